"""Manage the tables in a job's output directory."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velocensus import schemas
from velocensus.storage.scratch import new_scratch_path
from velocensus.storage.tables import DataFrameFactory, StoredTable


class Warehouse:
    """The stored tables, published results and quarantined rows under one directory.

    ``seeds`` maps standard table names to factories for their initial rows, used when a table does
    not exist yet. Tables without a seed start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        seeds: Mapping[str, DataFrameFactory] | None = None,
    ):
        self.spark = spark
        self.folder = str(base_dir) if base_dir else new_scratch_path(spark, "output")
        self._seeds = seeds or {}

    @cached_property
    def states(self) -> StoredTable:
        """The state dimension table."""
        return self._standard_table("state_dim")

    @cached_property
    def facts(self) -> StoredTable:
        """The city fact table."""
        return self._standard_table("city_facts")

    @cached_property
    def snapshots(self) -> StoredTable:
        """The table of capacity snapshots, one per feed."""
        return self._standard_table("capacity_snapshots")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        initial: DataFrameFactory | None = None,
    ) -> StoredTable:
        """Return the named table, which supports appends and overwrites."""
        return StoredTable(self.spark, self.path(name), schema, initial)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named output and return it as stored."""
        return self.table(name, df.schema).replace(df)

    def publish_text(self, name: str, lines_df: DataFrame) -> str:
        """Overwrite the named text output with a column of lines and return its directory."""
        table = StoredTable(
            self.spark, self.path(name), lines_df.schema, file_format="text"
        )
        table.replace(lines_df)
        return table.current_paths()[0]

    def set_aside(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Quarantine the rows rejected by this run."""
        return self.publish(f"quarantine/{name}", rejected_df)

    def _standard_table(self, name: str) -> StoredTable:
        return self.table(name, schemas.TABLES[name], self._seeds.get(name))
