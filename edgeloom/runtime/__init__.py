"""Shared operator runtime: scratch storage, lineage truncation, skew handling and partitioning for iterative jobs."""
