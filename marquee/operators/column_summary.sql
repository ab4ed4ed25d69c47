WITH v AS (
    SELECT 'user_id' AS "column", user_id::DOUBLE AS value FROM ratings
    UNION ALL SELECT 'movie_id', movie_id::DOUBLE FROM ratings
    UNION ALL SELECT 'rating', rating::DOUBLE FROM ratings
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY "column"
