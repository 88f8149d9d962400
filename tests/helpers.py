"""Helpers for writing test tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from velocensus import schemas

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(minutes=0.0):
    """Return the timestamp `minutes` minutes after midnight on 9 March 2025."""
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def write_parquet_file(path, table, rows):
    """Write tuples as one Parquet file with the schema of the named table."""
    fields = [field.split() for field in schemas.TABLES[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder, **tables):
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    for name in schemas.TABLES:
        write_parquet_file(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def list_committed_folders(output_dir, name):
    """Return the committed folders that make up the current version of an output."""
    current = {}
    for folder in sorted(
        marker.parent for marker in Path(output_dir, name).glob("*/_SUCCESS")
    ):
        _, *commit, kind = folder.name.split("-")
        if commit and not Path(output_dir, "commits", *commit).exists():
            continue
        if kind in ("whole", "parts"):
            current = {
                key: path
                for key, path in current.items()
                if kind == "parts" and "=" in key
            }
        current |= {path.name: path for path in list(folder.glob("part=*")) or [folder]}
    return list(current.values())


def stored_rows(output_dir, name):
    """Read a stored output as a list of dicts, without using Spark."""
    tables = [
        pq.read_table(path, partitioning=None)
        for path in list_committed_folders(output_dir, name)
    ]
    assert tables, f"{name} was never written."
    return [row for table in tables for row in table.to_pylist()]


def read_text_output(output_dir, name):
    (folder,) = list_committed_folders(output_dir, name)
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match in any order, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
