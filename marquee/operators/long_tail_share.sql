WITH a AS (SELECT movie_id, count(rating) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT count(*) AS movies, avg((n < 5)::INTEGER::DOUBLE) AS share_lt_5, avg((n < 10)::INTEGER::DOUBLE) AS share_lt_10
FROM a
