"""Prepare text corpora for language-model training.

Nothing else in the library depends on this package. Its operators expect DataFrames with the
columns named in their docstrings. Other columns are ignored unless documented as passed through.
"""
