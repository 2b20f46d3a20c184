"""Shipping Python code to executors.

Functions that run inside Spark tasks (pandas batch functions, state
functions) are serialized by value, so executors run them without having this
package installed; on a cluster that installs the package this changes nothing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize the functions and classes of `module_name` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
