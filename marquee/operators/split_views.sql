-- Shared views for the reference SQL of the split, candidate and feature queries:
-- the chronological split at 0.8 (nulls first, ties share a rank), the relevant
-- hold-out, the popularity stand-in candidates and their ranked unseen subset.
flagged AS (
    SELECT *,
           CASE WHEN count(*) OVER (PARTITION BY user_id) <= 1 THEN 0.0
                ELSE (rank() OVER (PARTITION BY user_id ORDER BY rated_at ASC NULLS FIRST) - 1)::DOUBLE
                     / (count(*) OVER (PARTITION BY user_id) - 1)
           END <= 0.8 AS in_train
    FROM ratings
),
train AS (SELECT user_id, movie_id, rating, rated_at FROM flagged WHERE in_train),
test AS (SELECT user_id, movie_id, rating, rated_at FROM flagged WHERE NOT in_train),
relevant AS (SELECT * FROM test WHERE rating >= 4.0),
popular AS (
    SELECT u.user_id, p.movie_id, p.score
    FROM (SELECT DISTINCT user_id FROM train) u
    CROSS JOIN (SELECT movie_id, count(*)::DOUBLE AS score FROM train
                WHERE movie_id IS NOT NULL GROUP BY movie_id
                ORDER BY score DESC, movie_id LIMIT 100) p
),
unseen AS (
    SELECT * FROM popular c
    WHERE NOT EXISTS (SELECT 1 FROM train t
                      WHERE t.user_id = c.user_id AND t.movie_id = c.movie_id)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank
    FROM unseen
),
eval_lists AS (
    SELECT p.user_id, p.pred_items, t.true_items
    FROM (SELECT user_id, list(movie_id ORDER BY rank, movie_id) AS pred_items
          FROM ranked GROUP BY user_id) p
    JOIN (SELECT user_id, list_sort(list_distinct(list(movie_id))) AS true_items
          FROM relevant WHERE movie_id IS NOT NULL GROUP BY user_id) t USING (user_id)
),
hit_lists AS (
    SELECT user_id, pred_items, true_items, len(true_items) AS t,
           list_filter(range(1, len(pred_items) + 1),
                       lambda i: list_contains(true_items, pred_items[i])) AS hit_pos
    FROM eval_lists
),
user_metrics AS (
    SELECT user_id,
           len(list_filter(hit_pos, lambda i: i <= 100))::DOUBLE / 100 AS precision_at_100,
           len(list_filter(hit_pos, lambda i: i <= 100))::DOUBLE / t AS recall_at_100,
           coalesce(list_sum(list_transform(list_filter(hit_pos, lambda i: i <= 100),
                                            lambda i: 1.0 / log2(i + 1))), 0.0)
             / list_sum(list_transform(range(1, least(t, 100) + 1), lambda i: 1.0 / log2(i + 1)))
             AS ndcg_at_100,
           coalesce(list_sum(list_transform(range(1, len(hit_pos) + 1),
                                            lambda j: j::DOUBLE / hit_pos[j])), 0.0) / t
             AS average_precision
    FROM hit_lists
),
gstats AS (
    SELECT avg(rating::DOUBLE) AS mu, stddev_samp(rating::DOUBLE) AS sigma, max(rated_at) AS last_at
    FROM train
),
item_stats AS (
    SELECT movie_id, avg(rating::DOUBLE) AS rbar, count(rating) AS n
    FROM train WHERE movie_id IS NOT NULL GROUP BY movie_id
),
item_bias AS (
    SELECT movie_id, n * (rbar - mu) / (10 + n) AS item_bias FROM item_stats, gstats
),
user_stats AS (
    SELECT user_id, avg(rating::DOUBLE) AS rbar, count(rating) AS n,
           stddev_samp(rating::DOUBLE) AS s, max(rated_at) AS last
    FROM train GROUP BY user_id
),
user_feats AS (
    SELECT user_id, rbar AS user_avg_rating, n AS user_rating_count,
           CASE WHEN n >= 2 THEN s ELSE 0.0 END AS user_rating_std,
           ln(1 + n) AS user_log_count,
           CAST(date_diff('day', CAST(timezone('UTC', last) AS DATE),
                          CAST(timezone('UTC', last_at) AS DATE)) AS INTEGER) AS days_since_last_activity,
           (n * CASE WHEN n >= 2 THEN s ELSE 0.0 END + 5 * sigma) / (n + 5) AS user_bayes_std
    FROM user_stats, gstats
),
user_bias AS (
    SELECT u.user_id,
           (u.n * (u.rbar - g.mu) - coalesce(b.s, 0.0)) / (10 + u.n) AS user_bias
    FROM user_stats u CROSS JOIN gstats g
    LEFT JOIN (SELECT t.user_id, sum(ib.item_bias) AS s
               FROM train t JOIN item_bias ib ON t.movie_id = ib.movie_id
               GROUP BY t.user_id) b ON b.user_id = u.user_id
),
expected AS (
    SELECT t.user_id, t.movie_id, t.rating, ub.user_bias, ib.item_bias,
           g.mu + ub.user_bias + ib.item_bias AS expected_rating
    FROM train t
    JOIN user_bias ub ON ub.user_id = t.user_id
    JOIN item_bias ib ON ib.movie_id = t.movie_id
    CROSS JOIN gstats g
),
weights AS (
    SELECT e.user_id, e.movie_id,
           tanh((e.rating::DOUBLE - e.expected_rating) / (1.0 * f.user_bayes_std + 1e-6)) AS weight
    FROM expected e JOIN user_feats f ON f.user_id = e.user_id
)
