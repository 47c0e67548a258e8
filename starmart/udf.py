"""Shipping Python task code to executors.

Functions run inside Arrow tasks (``mapInPandas``, ``applyInPandas``) are serialised with
cloudpickle. Modules registered here are serialised by value, so executors run them without the
package being installed on their side.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
