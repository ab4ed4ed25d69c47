WITH act AS (SELECT 'user' AS entity, user_id AS id, count(rating) AS n FROM ratings GROUP BY user_id
             UNION ALL
             SELECT 'movie', movie_id, count(rating) FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT entity, id, n FROM act
WHERE (entity = 'movie' AND n < 10) OR (entity = 'user' AND n < 40)
