SELECT * FROM eval_lists
