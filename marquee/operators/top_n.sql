SELECT user_id, movie_id, score, rank FROM ranked WHERE rank <= 10
