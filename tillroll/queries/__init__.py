"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the input folder and returns a DataFrame. Queries only select
tables and arguments for the library's operators and jobs. Any job output is written to a new
folder under ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    baskets,
    cleaning,
    clients,
    estimates,
    files,
    jobs,
    products,
    rankings,
    streams,
    suggestions,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    cleaning,
    clients,
    products,
    rankings,
    baskets,
    estimates,
    suggestions,
    jobs,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
