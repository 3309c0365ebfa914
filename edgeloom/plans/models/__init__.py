"""Queries that train a model and score a holdout set."""
