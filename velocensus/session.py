"""SparkSession setup and execution helpers."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch compiles more classes than the default 100-entry cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(local_cores: int | None = None, memory: str = "4g") -> SparkSession:
    """Start a session in local mode if ``local_cores`` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("velocensus").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": memory,
                "spark.sql.shuffle.partitions": local_cores,
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
