"""Guarded column expressions: text, dates, column names, and the same rules as SQL text."""
