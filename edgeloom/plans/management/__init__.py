"""Queries over the management graph: people and reporting lines."""
