"""Queries on the flow log."""
