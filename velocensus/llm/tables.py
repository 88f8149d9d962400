"""Helpers for reading corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from velocensus.sources.inputs import repartition_for_parsing


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table that is expensive to process, repartitioning it if it has too few files."""
    return repartition_for_parsing(
        read_table(spark, input_dir, name), [f"{input_dir}/{name}.parquet"]
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
