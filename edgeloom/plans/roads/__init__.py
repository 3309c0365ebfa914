"""Queries over the road network: junctions and roads."""
