"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cytotally.plans import (
    cohorts,
    comparisons,
    frequencies,
    loading,
    modelling,
    quality,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: query
        for module in (frequencies, comparisons, cohorts, quality, loading, modelling)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and query.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }
