"""Queries on the observed inventory, its change feed, its history and its dependencies."""
