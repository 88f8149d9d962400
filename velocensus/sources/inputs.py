"""Readers for the tables in a job's input folder."""

import math

from pyspark.sql import DataFrame, SparkSession

from velocensus import schemas
from velocensus.sources import snapshot_files
from velocensus.sources.directories import filter_to_latest_polls
from velocensus.storage.files import Location
from velocensus.storage.live_facts import LIVE_FACTS
from velocensus.storage.tables import MergedTable, StoredTable, empty_frame

# Maps directory labels to the city names used on the list pages, where the two differ.
DEFAULT_ALIASES = [("New York, NY", "New York City, NY")]

# Approximate default size of a Parquet row group, the smallest unit a file can be split into.
_ROW_GROUP_BYTES = 128 << 20
# Compressed size of pages or response bodies that justifies a separate parsing task.
_PARSE_TASK_BYTES = 64 << 10


class Inputs:
    """Reader for the raw and stored tables in one folder, using their declared schemas.

    A table is read from job output in ``NAME/``, falling back to ``NAME.parquet`` (a file or a
    folder of files). This lets one job's output folder serve as another job's input folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def pages(self) -> DataFrame:
        """Read the fetched city list pages."""
        return self._for_parsing("city_pages")

    def directories(self) -> DataFrame:
        """Read the bike-share directory polls."""
        return self._for_parsing("directory_responses")

    def details(self) -> DataFrame:
        """Read the detail responses, each listing one network's stations."""
        return self._for_parsing("detail_responses")

    def current_directories(self) -> DataFrame:
        """Read the directory responses for each feed's latest poll."""
        return filter_to_latest_polls(
            self.directories(), self.table("directory_responses")
        )

    def current_details(self) -> DataFrame:
        """Read the detail responses for each feed's latest poll."""
        return filter_to_latest_polls(self.details(), self.table("directory_responses"))

    def weather(self) -> DataFrame:
        """Read the weather responses, each with the current conditions at one location."""
        return self._for_parsing("weather_responses")

    def readings(self) -> DataFrame:
        """Read the station counts logged between polls."""
        return self.table("station_readings")

    def states(self) -> DataFrame:
        """Read the state dimension table."""
        return self.table("state_dim")

    def facts(self) -> DataFrame:
        """Read the city fact table, as of the latest micro-batch if a stream maintains it."""
        live_table = MergedTable(self.spark, self.folder, LIVE_FACTS)
        if live_table.current_paths():
            return live_table.read().selectExpr(*schemas.FACT_COLUMNS)
        return self.table("city_facts")

    def snapshots(self) -> DataFrame:
        """Read any capacity snapshots, from a table or from ``snapshot_files/FEED_ID.json``.

        Files exported by a job are used only if the folder has no snapshot table.
        """
        snapshot_dir = f"{self.folder}/snapshot_files"
        if exported_paths := StoredTable(
            self.spark, snapshot_dir, None
        ).current_paths():
            if not self.paths("capacity_snapshots"):
                return snapshot_files.read_files(self.spark, exported_paths[0])
        elif (
            folder := Location(self.spark, snapshot_dir)
        ).exists() and not folder.children("*-whole"):
            return snapshot_files.read_files(self.spark, snapshot_dir)
        return self.table_or_empty("capacity_snapshots")

    def weather_snapshots(self) -> DataFrame:
        """Read the temperature snapshots saved by earlier runs."""
        return self._for_parsing("weather_snapshots")

    def aliases(self) -> DataFrame:
        """Read the directory label aliases, using the defaults if the table is missing."""
        if paths := self.paths("label_aliases"):
            return self._read("label_aliases", paths)
        return self.spark.createDataFrame(
            DEFAULT_ALIASES, schemas.TABLES["label_aliases"]
        )

    def paths(self, name: str) -> list[str]:
        """Return the table's data paths, or an empty list if it is missing."""
        stored_table = StoredTable(
            self.spark, f"{self.folder}/{name}", schemas.TABLES[name]
        )
        if stored_paths := stored_table.current_paths():
            return stored_paths
        parquet_path = f"{self.folder}/{name}.parquet"
        return [parquet_path] if Location(self.spark, parquet_path).exists() else []

    def table(self, name: str) -> DataFrame:
        """Read a required table, raising ``FileNotFoundError`` if it is missing."""
        return self._read(name, self.paths(name))

    def table_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        paths = self.paths(name)
        return (
            self._read(name, paths)
            if paths
            else empty_frame(self.spark, schemas.TABLES[name])
        )

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"There is no table {name} in {self.folder}.")
        # Select the declared columns to drop any extra ones added by partition discovery.
        columns = schemas.column_names(name)
        return (
            self.spark.read.schema(schemas.TABLES[name])
            .parquet(*paths)
            .selectExpr(*columns)
        )

    def _for_parsing(self, name: str) -> DataFrame:
        paths = self.paths(name)
        return repartition_for_parsing(self._read(name, paths), paths)


def repartition_for_parsing(df: DataFrame, paths: list[str]) -> DataFrame:
    """Repartition data read from ``paths`` if too few input splits would leave most cores idle."""
    sizes = [Location(df.sparkSession, path).size() for path in paths]
    num_splits = sum(max(size.files, size.bytes // _ROW_GROUP_BYTES) for size in sizes)
    num_tasks = estimate_parse_tasks(df.sparkSession, sum(size.bytes for size in sizes))
    return df.repartition(num_tasks) if num_tasks >= 2 * num_splits else df


def estimate_parse_tasks(spark: SparkSession, compressed_bytes: int) -> int:
    """Estimate the number of parsing tasks from the input size, capped at default parallelism."""
    target_tasks = math.ceil(compressed_bytes / _PARSE_TASK_BYTES)
    return max(1, min(target_tasks, spark.sparkContext.defaultParallelism))
