WITH t AS (
    SELECT count(*)::DOUBLE AS rows, count(DISTINCT user_id)::DOUBLE AS users,
           count(DISTINCT movie_id)::DOUBLE AS movies,
           count(*) FILTER (WHERE movie_id IS NULL)::DOUBLE AS null_movie_id,
           count(*) FILTER (WHERE rating IS NULL)::DOUBLE AS null_rating,
           count(*) FILTER (WHERE rated_at IS NULL)::DOUBLE AS null_rated_at,
           avg(rating::DOUBLE) AS mean_rating, stddev_samp(rating::DOUBLE) AS std_rating,
           min(epoch(rated_at))::DOUBLE AS first_rated_at, max(epoch(rated_at))::DOUBLE AS last_rated_at
    FROM ratings),
u AS (SELECT min(n)::DOUBLE AS min_user_ratings, max(n)::DOUBLE AS max_user_ratings
      FROM (SELECT count(rating) AS n FROM ratings GROUP BY user_id)),
m AS (SELECT avg((n < 5)::INTEGER::DOUBLE) AS share_movies_lt_5, avg((n < 10)::INTEGER::DOUBLE) AS share_movies_lt_10
      FROM (SELECT count(rating) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)),
w AS (SELECT *, 100.0 * rows / (users * movies) AS density_pct FROM t, u, m)
UNPIVOT w ON rows, users, movies, density_pct, null_movie_id, null_rating, null_rated_at,
   min_user_ratings, max_user_ratings, mean_rating, std_rating, share_movies_lt_5,
   share_movies_lt_10, first_rated_at, last_rated_at
INTO NAME metric VALUE value
