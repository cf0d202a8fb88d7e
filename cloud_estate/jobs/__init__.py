"""Batch entry points that read an input directory and write reports or update state tables."""
