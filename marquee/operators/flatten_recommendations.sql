WITH nested AS (
    SELECT user_id, list({'movie_id': movie_id, 'score': score} ORDER BY score DESC, movie_id) AS recs
    FROM popular GROUP BY user_id
)
SELECT user_id, r.movie_id, r.score, CAST(pos AS INTEGER) AS pos
FROM (SELECT user_id, unnest(recs) AS r, generate_subscripts(recs, 1) AS pos FROM nested)
