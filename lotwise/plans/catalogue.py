"""Discovery of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import (
    accuracy,
    cleaning,
    features,
    market,
    modelling,
    profiling,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions defined in the query modules, by name."""
    return {
        name: function
        for module in (
            market,
            profiling,
            accuracy,
            cleaning,
            features,
            modelling,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
