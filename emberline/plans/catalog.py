"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.plans import (
    evaluation,
    features,
    ingestion,
    readings,
    scoring,
    store,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = (readings, ingestion, store, features, training, scoring, evaluation, streams)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in GROUPS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
