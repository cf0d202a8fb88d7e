"""Core analyses, implemented as DataFrame transformations."""
