"""Read and write capacity snapshots as a directory of JSON files, one per feed."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.session import register_module_by_value
from velocensus.storage.files import Location

register_module_by_value(__name__)


def format_snapshot_json(snapshots_df: DataFrame) -> DataFrame:
    """Return ``feed_id, body`` per valid parsed snapshot, as ASCII JSON with one label per line."""

    @F.arrow_udf("string")
    def serialize_entries(labels: pa.Array, capacities: pa.Array) -> pa.Array:
        documents = (
            dict(zip(*row)) for row in zip(labels.to_pylist(), capacities.to_pylist())
        )
        return pa.array(
            [json.dumps(document, indent=4) for document in documents], pa.string()
        )

    body = serialize_entries("entries.label", "entries.capacity").alias("body")
    return snapshots_df.filter("entries IS NOT NULL").select("feed_id", body)


def write_files(bodies_df: DataFrame, output_dir: str) -> None:
    """Write each ``body`` from the executors to ``FEED_ID.json`` in an existing directory.

    Spark's built-in writers do not support custom file names. Each file is written to a temporary
    path and renamed when complete, so a failed or retried task leaves no partial JSON file.
    """
    output_uri = Location(bodies_df.sparkSession, output_dir).uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(output_uri)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(row["body"].encode())
                fs.move(temp_path, f"{path}/{row['feed_id']}.json")
            yield batch.select(["feed_id"])

    bodies_df.mapInArrow(write_batches, "feed_id BIGINT").write.format("noop").mode(
        "append"
    ).save()


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of ``FEED_ID.json`` files as rows of the snapshot table."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.json")
        .load(input_dir)
    )
    return files_df.selectExpr(
        r"try_cast(regexp_extract(path, '/(-?[0-9]+)[.]json$') AS BIGINT) AS feed_id",
        "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS saved_at",
        "CAST(content AS STRING) AS body",
    ).filter("feed_id IS NOT NULL")
