"""Operators that turn a large text corpus into training data: filtering, deduplication, mixing and tokenising.

Nothing else in the library depends on this package. Unless documented otherwise, an operator preserves all input
columns, overwrites any that share a name with its output columns, and returns an empty DataFrame for empty input.
"""
