-- Tag vectors: every movie x every tag, missing cells 0, in tag order.
WITH vec_tags AS (SELECT DISTINCT tag_id FROM genome_scores WHERE tag_id IS NOT NULL),
vec_movies AS (SELECT DISTINCT movie_id FROM genome_scores),
vec_cells AS (SELECT movie_id, tag_id, max(relevance)::DOUBLE AS r FROM genome_scores GROUP BY ALL),
vec_long AS (
    SELECT m.movie_id, t.tag_id, coalesce(c.r, 0.0) AS x
    FROM vec_movies m CROSS JOIN vec_tags t
    LEFT JOIN vec_cells c ON c.movie_id = m.movie_id AND c.tag_id = t.tag_id
)
SELECT movie_id, list(x ORDER BY tag_id) AS features FROM vec_long GROUP BY movie_id
