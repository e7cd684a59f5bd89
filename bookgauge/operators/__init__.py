"""General-purpose DataFrame operators that stay distributed under key or value skew."""
