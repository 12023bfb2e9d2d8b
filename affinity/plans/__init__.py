"""Whole queries: operators composed over a folder of stored tables."""
