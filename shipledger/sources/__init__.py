"""Data sources and storage: source tables, delimited text and the warehouse."""
