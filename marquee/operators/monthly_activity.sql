WITH dated AS (
    SELECT *, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings WHERE rated_at IS NOT NULL
),
first_users AS (SELECT user_id, min(month) AS month FROM dated GROUP BY user_id),
first_movies AS (SELECT movie_id, min(month) AS month FROM dated WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT
    month,
    count(*) AS ratings,
    count(DISTINCT user_id) AS users,
    count(DISTINCT movie_id) AS movies,
    (SELECT count(*) FROM first_users f WHERE f.month = dated.month) AS new_users,
    (SELECT count(*) FROM first_movies f WHERE f.month = dated.month) AS new_movies,
    avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM dated
GROUP BY month
