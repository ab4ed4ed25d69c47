"""marquee: offline movie recommendation analytics on Spark.

The package turns a timestamped rating log and a movie-by-tag score matrix into
profiles, a per-user chronological split, collaborative-filtering candidates,
user/item/bias features, PCA content embeddings, reranked short lists and
ranking metrics. Every operator is a function from DataFrames to DataFrames on
a session owned by the caller; nothing large is collected to the driver.
"""

__all__ = ["columns", "workspace"]
