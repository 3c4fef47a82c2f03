"""Cohort analytics for per-sample immune-cell counts, on Apache Spark."""

import sys

from pyspark import cloudpickle

from cytotally.errors import (
    LoadRefused,
    NotConverged,
    PublicationConflict,
    SheetError,
    StoreDamaged,
    StoreNotLoaded,
    VersionExpired,
)
from cytotally.operators.cohorts import Cohort
from cytotally.schema import POPULATIONS, Study

__all__ = [
    "POPULATIONS",
    "Cohort",
    "LoadRefused",
    "NotConverged",
    "PublicationConflict",
    "SheetError",
    "StoreDamaged",
    "StoreNotLoaded",
    "Study",
    "VersionExpired",
]

# Pickle the few executor-side functions by value so they ship with the job. Executors need NumPy,
# pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
