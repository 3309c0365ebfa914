"""Column functions and small helpers that run in Python workers."""
