"""Shipping of Python code that runs inside Spark tasks.

Functions handed to ``applyInPandas`` are pickled on the driver. Registering
their module for pickling by value sends the code itself with the task, so
executors do not need the package installed.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle the functions of ``module`` by value when sent to executors."""
    cloudpickle.register_pickle_by_value(module)
