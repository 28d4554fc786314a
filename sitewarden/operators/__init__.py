"""General-purpose DataFrame operators that tolerate data skew."""
