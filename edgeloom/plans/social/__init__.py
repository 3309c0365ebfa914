"""Queries over the social graph: people and relationships."""
