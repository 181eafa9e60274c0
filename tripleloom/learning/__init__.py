"""Graph completion models: class, link and category prediction, and page embeddings."""
