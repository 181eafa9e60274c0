"""Structured Streaming jobs for incoming dump files and the change feed.

Each job's `writer` builds a `DataStreamWriter` from a stream; the caller sets the checkpoint
location and trigger. Every job can be stopped at any point and resumed without data loss or
duplicates.
"""
