"""Ship executor-side Python with the task.

The few functions that run in Python on executors (the exact-text decoder, the REST fetcher)
are pickled by value, so executors can run them without barflow being installed there; only
pandas and the standard library are needed on the workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
