SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       100.0 * count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)::DOUBLE) AS density_pct
FROM ratings
