"""Generic DataFrame operators that stay exact and balance load on large or skewed groups."""
