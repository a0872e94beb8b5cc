"""Domain-agnostic DataFrame operators. All of them handle heavily skewed keys."""
