"""Shipping this package's Python code to executors.

Functions that run inside Python workers (page parsing, model training) live
in modules registered here to be pickled by value, so a job works on
executors where this package is not installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
