"""Driver-side helpers: shipping Python code that runs inside Spark tasks, and
submitting independent Spark jobs together."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value when sent to Python workers.

    Pandas UDFs defined in this package then run on executors that do not
    have the package installed; modules they use (numpy, pandas) are still
    imported on the worker.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_together(fn, items, workers: int | None = None) -> list:
    """``[fn(item) for item in items]`` with the calls made from driver threads.

    Each call submits independent Spark jobs; submitting them together lets
    the scheduler fill idle executors with the next job. Results keep the
    order of ``items``.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=workers or len(items)) as pool:
        return list(pool.map(fn, items))
