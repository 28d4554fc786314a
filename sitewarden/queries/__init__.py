"""Named queries: functions of ``(spark, data_dir)`` that run a plan or job on a data directory.

Queries that write output use a new directory under ``spark.checkpoint.dir``, which is retained
for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitewarden.queries import (
    accidents,
    citations,
    ingest,
    inspections,
    models,
    places,
    reports,
    rules,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    modules = (
        reports,
        ingest,
        rules,
        citations,
        inspections,
        accidents,
        places,
        streams,
        models,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
