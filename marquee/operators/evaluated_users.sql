SELECT (SELECT count(DISTINCT user_id) FROM ranked) AS users_with_candidates,
       (SELECT count(DISTINCT user_id) FROM relevant WHERE movie_id IS NOT NULL) AS users_with_relevant,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ranked
                              INTERSECT
                              SELECT DISTINCT user_id FROM relevant WHERE movie_id IS NOT NULL)) AS users_evaluated,
       (SELECT count(DISTINCT user_id) FROM test) AS test_users
