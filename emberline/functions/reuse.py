"""Helpers to avoid evaluating expensive expressions more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters and projections reuse its value instead of recomputing it.

    Catalyst inlines projected expressions during predicate pushdown, which would repeat a parse for
    every field that the filter references. A generator acts as an optimisation barrier.
    """
    return F.explode(F.array(expr))
