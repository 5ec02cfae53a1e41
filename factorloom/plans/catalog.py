"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.plans import (
    bars,
    dataset,
    factors,
    market,
    master,
    models,
    refresh,
    research,
    snapshots,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        master,
        refresh,
        snapshots,
        bars,
        factors,
        dataset,
        research,
        market,
        models,
        streams,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
