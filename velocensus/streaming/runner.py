"""Read raw tables as streams and run streaming queries that write to stored tables."""

import math
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velocensus.session import run_concurrently
from velocensus.sources.inputs import Inputs, estimate_parse_tasks
from velocensus.storage.files import Location
from velocensus.storage.scratch import short_lived_scratch
from velocensus.storage.tables import (
    KeyedOutput,
    MergedTable,
    DataFrameFactory,
    StoredTable,
)
from velocensus.storage.warehouse import Warehouse

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    The initial backlog is processed in ``batches`` micro-batches, or more if a batch would exceed
    ``max_files`` files. If ``interval`` is set (e.g. ``"1 minute"``), the stream instead reads up
    to ``max_files`` new files per interval until it is stopped.
    """

    batches: int = 3
    max_files: int = 1000
    interval: str | None = None

    def __post_init__(self) -> None:
        if min(self.batches, self.max_files) < 1:
            raise ValueError("A stream needs at least one batch of at least one file.")

    def files_per_batch(self, num_files: int) -> int:
        """Return the maximum files per micro-batch for an initial backlog of ``num_files``."""
        if self.interval or not num_files:
            return self.max_files
        return min(math.ceil(num_files / self.batches), self.max_files)


class StreamRun:
    """A single run of a named stream, checkpointed in the output directory."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        name: str,
        trigger: TriggerConfig,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, input_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self._home = self.warehouse.path(f"streams/{name}")
        self._pace = trigger
        self._outputs: list[MergedTable] = []
        self._quarantines: dict[str, MergedTable] = {}

    def follow(self, *table_names: str) -> list[DataFrame]:
        """Return a streaming DataFrame for each input table, using its declared schema."""
        return run_concurrently(
            self.spark, *(partial(self._follow, name) for name in table_names)
        )

    def output(
        self, table_spec: KeyedOutput, initial: DataFrameFactory | None = None
    ) -> MergedTable:
        """Open and register an output table, which is compacted at the start and end of the run."""
        table = MergedTable(self.spark, self.warehouse.folder, table_spec, initial)
        if initial:
            table.ensure()
        table.compact()
        self._outputs.append(table)
        return table

    def memory(self, table_spec: KeyedOutput) -> MergedTable:
        """Open a state table that persists across micro-batches."""
        return MergedTable(self.spark, self._home, table_spec)

    def set_aside(self, name: str, rejected_rows: DataFrame) -> None:
        """Merge rejected rows into the stream's deduplicated quarantine table."""
        self._quarantine(name).merge(rejected_rows)

    def process(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame], object]
    ) -> None:
        """Call ``batch_handler`` on each micro-batch. An interrupted batch is replayed on restart."""

        def handle_batch(batch: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch():
                batch_handler(batch)

        interval = self._pace.interval
        query = (
            stream.writeStream.foreachBatch(handle_batch)
            .option("checkpointLocation", f"{self._home}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

        quarantine_names = Location(self.spark, f"{self._home}/quarantine").children()
        tables = [*self._outputs, *map(self._quarantine, quarantine_names)]
        run_concurrently(self.spark, *(table.compact for table in tables))

    def _quarantine(self, name: str) -> MergedTable:
        if name not in self._quarantines:
            table_spec = KeyedOutput(
                f"quarantine/{name}", None, lambda rows: rows.distinct()
            )
            self._quarantines[name] = self.memory(table_spec)
        return self._quarantines[name]

    def _follow(self, name: str) -> DataFrame:
        df, paths = self.inputs.table(name), self.inputs.paths(name)
        if (source_file := Location(self.spark, paths[0])).is_file():
            paths = self._deal_out(name, df, source_file)
        num_files = sum(Location(self.spark, path).count_data_files() for path in paths)
        source_path = (
            paths[0] if paths[0].endswith(".parquet") else self._versions_pattern(paths)
        )
        return (
            self.spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", self._pace.files_per_batch(num_files))
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(source_path)
            .select(*df.columns)
        )

    def _versions_pattern(self, paths: list[str]) -> str:
        """Build a glob matching a table's current, committed version directories.

        If a trigger interval is set, the glob also matches future versions.
        """
        table_dir = posixpath.dirname(paths[0])
        patterns = [posixpath.basename(path) for path in paths]
        if self._pace.interval:
            latest_version = (
                f"{StoredTable(self.spark, table_dir, None).next_version() - 1:08d}"
            )
            patterns += [
                f"{latest_version[:i]}[{int(digit) + 1}-9]*"
                for i, digit in enumerate(latest_version)
                if digit != "9"
            ]
        return f"{table_dir}/{{{','.join(patterns)}}}"

    def _deal_out(self, name: str, df: DataFrame, source_file: Location) -> list[str]:
        """Range-partition a single file by ID, since micro-batches consist of whole files.

        The file is staged again if it has been modified; duplicate rows are harmless.
        """
        staging_table = StoredTable(self.spark, f"{self._home}/inbox/{name}", df.schema)
        staged_paths = staging_table.current_paths()
        if (
            not staged_paths
            or Location(self.spark, staged_paths[-1]).modified_at()
            < source_file.modified_at()
        ):
            partitions_per_batch = estimate_parse_tasks(
                self.spark, source_file.size().bytes // self._pace.batches
            )
            staging_table.append(
                df.repartitionByRange(
                    self._pace.batches * partitions_per_batch, df.columns[0]
                )
            )
        return staging_table.current_paths()
