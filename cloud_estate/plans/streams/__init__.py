"""Queries that run a stream over all available input and return its output table."""
