"""Readers and writers for input tables, copy endpoints, snapshots and job state."""
