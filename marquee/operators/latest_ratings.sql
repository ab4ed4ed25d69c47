SELECT user_id, movie_id, arg_max(rating, (rated_at IS NOT NULL, coalesce(rated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), rating)) AS rating,
       arg_max(rated_at, (rated_at IS NOT NULL, coalesce(rated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), rating)) AS rated_at
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id, movie_id
