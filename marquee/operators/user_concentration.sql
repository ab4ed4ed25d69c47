WITH per_user AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
user_order AS (SELECT n, row_number() OVER (ORDER BY n DESC, user_id) AS r FROM per_user),
totals AS (SELECT count(*) AS users, sum(n) AS rows FROM per_user),
fractions AS (SELECT unnest([0.001, 0.01, 0.1]) AS fraction)
SELECT f.fraction::DOUBLE AS fraction, ceil(t.users * f.fraction)::BIGINT AS users_in_top,
       (SELECT coalesce(sum(n), 0) FROM user_order WHERE r <= ceil(t.users * f.fraction))::BIGINT AS rows_in_top,
       (SELECT coalesce(sum(n), 0) FROM user_order WHERE r <= ceil(t.users * f.fraction))::DOUBLE / t.rows AS share
FROM fractions f, totals t
