"""Fault injection that simulates a node failure partway through a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class InjectedFailure(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stopping(table, after):
    """Allow ``after`` writes to the table. The next one omits its _SUCCESS marker and raises."""
    original_save = DataFrameWriter.save
    write_counter = count()

    def save_or_fail(writer, path, *args):
        if f"/{table}/0" not in path or next(write_counter) < after:
            return original_save(writer, path, *args)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        original_save(writer, path, *args)
        raise InjectedFailure("stopped on purpose")

    with patch.object(DataFrameWriter, "save", save_or_fail):
        yield
