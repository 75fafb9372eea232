"""Sending Python helpers to executors together with the tasks that use them.

Functions run by pandas UDFs or state functions are pickled on the driver. By
default a function from an importable module is pickled as a reference, so each
Python worker must be able to import this package. Registering a module for
pickling by value puts its code into the task itself, so jobs work on clusters
where the package is not installed on the executors.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle

_shipped: set[str] = set()


def ship_with_tasks(module: ModuleType) -> None:
    if module.__name__ not in _shipped:
        cloudpickle.register_pickle_by_value(module)
        _shipped.add(module.__name__)
