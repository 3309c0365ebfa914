"""Queries that read a table as a stream and return the incrementally maintained output table."""
