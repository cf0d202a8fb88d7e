"""Queries on firewalls, locks, logins and role grants."""
