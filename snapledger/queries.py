"""Named query discovery. Each NAME_query takes a session and a directory of input tables, and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapledger import models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    queries = {}
    for package in (plans, streaming, reports, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removesuffix("_query"): query
                for name, query in members.items()
                if name.endswith("_query")
            }
    return dict(sorted(queries.items()))
