"""Reusable relational building blocks: dimension joins, top-k, row checks."""
