"""Page, category and class analytics built on joins and aggregations."""
