"""Incremental updates: apply the change feed to a release without a full re-import."""
