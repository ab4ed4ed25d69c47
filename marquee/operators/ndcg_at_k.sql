SELECT user_id, ndcg_at_100 FROM user_metrics
