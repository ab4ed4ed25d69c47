SELECT (SELECT count(*) FROM train) AS train_rows,
       (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(*) FROM train)::DOUBLE
         / ((SELECT count(*) FROM train) + (SELECT count(*) FROM test)) AS train_share,
       (SELECT count(DISTINCT user_id) FROM ratings)
         - (SELECT count(DISTINCT user_id) FROM test) AS users_without_test
