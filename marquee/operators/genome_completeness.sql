SELECT count(DISTINCT movie_id) AS movies, count(DISTINCT tag_id) AS tags,
       (SELECT count(*) FROM (SELECT DISTINCT movie_id, tag_id FROM genome_scores WHERE relevance IS NOT NULL)) AS cells_present,
       count(DISTINCT movie_id) * count(DISTINCT tag_id)
         - (SELECT count(*) FROM (SELECT DISTINCT movie_id, tag_id FROM genome_scores WHERE relevance IS NOT NULL)) AS cells_missing,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM genome_scores)) AS repeated_rows,
       count(*) FILTER (WHERE relevance IS NULL) AS null_relevance
FROM genome_scores
