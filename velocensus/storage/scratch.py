"""Materialise intermediate results on shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from velocensus.storage.files import Location

_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, or a local temp directory if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    return (
        f"{checkpoint_dir or temporary_folder(sc.master)}/{prefix}-{uuid.uuid4().hex}"
    )


@cache
def temporary_folder(master: str) -> str:
    """Return a temporary directory that is deleted on process exit. Requires local mode."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="velocensus-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage. By default, files are kept until exit.

    Unlike a checkpoint, Parquet files support column pruning and give the optimiser accurate size
    statistics, so later broadcast decisions are based on the actual data size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    if (temp_paths := _temp_locations.get()) is not None:
        temp_paths.append(Location(spark, path))
    else:
        Location(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise the rows and return them with aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch files on exit, so that streaming jobs do not accumulate them."""
    temp_paths: list[Location] = []
    token = _temp_locations.set(temp_paths)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for path in temp_paths:
            path.remove()


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate scratch files."""
    outer_context = copy_context()
    with short_lived_scratch():
        return outer_context.run(materialize, compute())
