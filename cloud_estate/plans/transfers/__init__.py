"""Queries that transfer tables between storage systems and return the data in the target."""
