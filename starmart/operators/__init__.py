"""Operators: relational building blocks the star schema and reports share."""
