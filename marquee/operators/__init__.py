"""DataFrame-to-DataFrame operators: split, candidates, metrics, features,
profiling, tag vectors and embeddings, content match, ALS retrieval and reranking."""
