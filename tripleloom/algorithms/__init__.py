"""Iterative algorithms on (src, dst) edge tables. Graphs are never collected into one process."""
