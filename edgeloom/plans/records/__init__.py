"""Queries over non-graph datasets: text lines, numbers and key-value pairs."""
