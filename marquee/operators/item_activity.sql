SELECT movie_id, count(rating) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
