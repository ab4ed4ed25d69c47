SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN (CASE WHEN count(*) OVER (PARTITION BY user_id) <= 1 THEN 0.0
                       ELSE (rank() OVER (PARTITION BY user_id ORDER BY rated_at ASC NULLS FIRST) - 1)::DOUBLE
                            / (count(*) OVER (PARTITION BY user_id) - 1) END) <= 0.8
            THEN 'fit' ELSE 'validation' END AS slice
FROM train
