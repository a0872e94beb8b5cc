"""Read-only profiling of a source: its columns, keys, values, relationships and grain."""
