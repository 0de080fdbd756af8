"""Products and ratings: a keyed catalog, embeddings, and recommendations."""
