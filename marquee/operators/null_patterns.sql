SELECT user_id IS NULL AS user_id_null, movie_id IS NULL AS movie_id_null,
       rating IS NULL AS rating_null, rated_at IS NULL AS rated_at_null, count(*) AS rows
FROM ratings GROUP BY ALL
