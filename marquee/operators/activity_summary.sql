WITH act AS (SELECT 'user' AS entity, user_id AS id, count(rating) AS n FROM ratings GROUP BY user_id
             UNION ALL
             SELECT 'movie', movie_id, count(rating) FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT entity, count(n) AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n)::DOUBLE AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75,
       max(n)::DOUBLE AS max
FROM act GROUP BY entity
