WITH vec_tags AS (SELECT DISTINCT tag_id FROM genome_scores WHERE tag_id IS NOT NULL),
vec_movies AS (SELECT DISTINCT movie_id FROM genome_scores),
vec_cells AS (SELECT movie_id, tag_id, max(relevance)::DOUBLE AS r FROM genome_scores GROUP BY ALL),
vec_long AS (
    SELECT m.movie_id, t.tag_id, coalesce(c.r, 0.0) AS x
    FROM vec_movies m CROSS JOIN vec_tags t
    LEFT JOIN vec_cells c ON c.movie_id = m.movie_id AND c.tag_id = t.tag_id
),
moments AS (SELECT tag_id, avg(x) AS m, stddev_samp(x) AS s FROM vec_long GROUP BY tag_id)
SELECT movie_id,
       list(CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (x - m) / s END ORDER BY tag_id) AS scaled
FROM vec_long JOIN moments USING (tag_id) GROUP BY movie_id
