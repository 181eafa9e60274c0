"""Prepare text for training language models: extract, filter, deduplicate, tokenize and pack it.

Nothing else in the library imports this package. It requires the `tripleloom[llm]` extra.
"""
