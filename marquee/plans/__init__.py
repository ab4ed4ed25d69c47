"""Jobs over a folder of stored tables: each function takes (spark, folder),
reads the tables it needs and returns the result DataFrame."""
