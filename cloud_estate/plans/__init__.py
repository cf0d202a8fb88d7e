"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that run a write job point it at a scratch directory and return its output. To persist the
output, call the job directly with your own directory.

Each query also has a reference SQL definition in a file of the same name in its package.
"""
