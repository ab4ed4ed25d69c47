SELECT user_id, count(rating) AS n FROM ratings GROUP BY user_id
