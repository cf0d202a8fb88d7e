"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimization_barrier(value: Column) -> Column:
    """Force the expression to be evaluated in its own plan node.

    The optimizer inlines regular columns into downstream filters and evaluates them on local
    relations before constant folding. Wrapping the expression in a generator prevents both.
    """
    return F.explode_outer(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced."""
    return F.get(F.transform(F.array(value), body), 0)
