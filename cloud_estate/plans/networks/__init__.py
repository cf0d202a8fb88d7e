"""Queries on the address plan and the traffic rules."""
