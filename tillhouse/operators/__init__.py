"""General-purpose DataFrame operators that tolerate skewed keys."""
