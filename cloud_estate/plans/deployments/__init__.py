"""Queries on deployment inputs, plans and their effects."""
