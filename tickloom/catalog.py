"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.microstructure import queries as microstructure
from tickloom.models import queries as models
from tickloom.plans import queries as plans
from tickloom.prices import queries as prices
from tickloom.quality import queries as quality
from tickloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, prices, microstructure, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
