"""Operators that turn crawled text into training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the stored tables.
"""
