"""General-purpose relational operators that stay distributed under heavy key skew."""
