"""Relational building blocks: each takes and returns lazy DataFrames."""
