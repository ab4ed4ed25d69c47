SELECT user_id, recall_at_100 FROM user_metrics
