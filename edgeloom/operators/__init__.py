"""DataFrame and graph operators, independent of table names and storage paths."""
