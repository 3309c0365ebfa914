"""Readers and writers. All paths are supplied by the caller."""
