"""Built-in jobs and reports for a parcel carrier's platform tables.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir``. Each subpackage's ``sql`` module contains the equivalent DuckDB SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries defined in the subpackages, keyed by function name."""
    queries = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        package, _, module = module_info.name.rpartition(".")
        if package != __name__ and module != "sql":
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = member
    return queries
