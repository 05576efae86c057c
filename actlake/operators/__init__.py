"""Reusable DataFrame operators: relational helpers, ordering, sessions, graphs, sketches."""
