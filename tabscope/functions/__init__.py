"""Column-level building blocks: categories, predicates, parsers."""
