SELECT tag_id,
       (SELECT count(DISTINCT movie_id) FROM genome_scores)
         - count(DISTINCT movie_id) FILTER (WHERE relevance IS NOT NULL) AS null_cells
FROM genome_scores GROUP BY tag_id
