SELECT avg(precision_at_100) AS precision_at_100, avg(recall_at_100) AS recall_at_100,
       avg(ndcg_at_100) AS ndcg_at_100, avg(average_precision) AS map, count(*) AS users
FROM user_metrics
