SELECT user_id, precision_at_100 FROM user_metrics
