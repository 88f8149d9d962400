"""Table extraction from a column of HTML pages."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from velocensus.session import register_module_by_value
from velocensus.sources.html_scanner import Row, scan_table

register_module_by_value(__name__)

# The class attribute of the table that lists the cities.
CITY_TABLE_CLASS = "sortable wikitable sticky-header-multi static-row-numbers sort-under col1left col2center"

_MAX_BATCH_CHARACTERS = 8 << 20
# Estimated size overhead per cell, in addition to its text and title.
_CELL_CHARACTERS = 64
_CELLS_PER_CHUNK = 16
_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.int32(),
        "piece": pa.int32(),
        "texts": pa.list_(pa.string()),
        "titles": pa.list_(pa.string()),
        "page_problem": pa.string(),
    }
)


def extract_table_rows(
    pages: DataFrame, leading: int, table_class: str = CITY_TABLE_CLASS
) -> DataFrame:
    """Return one row per ``tr`` in each page's first matching table, with a ``cells`` count.

    ``texts`` and ``titles`` hold the text and first link title of the first ``leading`` cells,
    followed by those of later cells not nested in an earlier one. A page that is null or has no
    matching table produces a single row with ``row_idx`` -1 and ``page_problem`` set.
    """
    return _scan_tables(pages, table_class, lambda row: [row.outline(leading)]).drop(
        "piece"
    )


def extract_table_cells(
    pages: DataFrame, table_class: str = CITY_TABLE_CLASS
) -> DataFrame:
    """Return one row per ``td`` in each ``tr``. Wide rows are streamed in chunks to save memory."""
    chunks = _scan_tables(
        pages, table_class, lambda row: batched(row, _CELLS_PER_CHUNK)
    )
    return chunks.selectExpr(
        "*", "posexplode(arrays_zip(texts, titles)) AS (at, cell)"
    ).selectExpr(
        "page_id",
        "row_idx",
        f"piece * {_CELLS_PER_CHUNK} + at AS cell_idx",
        "cell.texts AS cell_text",
        "cell.titles AS link_title",
    )


def _scan_tables(
    pages: DataFrame, table_class: str, chunk_row: Callable[[Row], Iterator]
) -> DataFrame:
    def scan_page(page_id: int, url: str, html: str | None) -> Iterator[tuple]:
        rows = None if html is None else scan_table(html, table_class)
        if rows is None:
            yield page_id, url, -1, 0, 0, [], [], (
                "no_page" if html is None else "no_table"
            )
        for row_idx, row in enumerate(rows or []):
            for chunk_idx, cells in enumerate(chunk_row(row)):
                texts = [cell.text for cell in cells]
                titles = [cell.title for cell in cells]
                yield page_id, url, row_idx, len(row), chunk_idx, texts, titles, None

    def scan_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            row
            for batch in batches
            for page in zip(*batch.columns)
            for row in scan_page(*(field.as_py() for field in page))
        )

    return pages.select("page_id", "url", "html").mapInArrow(
        scan_pages, from_arrow_schema(_SCHEMA)
    )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches by estimated size.

    Nested cells duplicate their text, so a row count limit would not bound the batch size.
    """
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        texts, titles = row[5:7]
        buffer_size += sum(
            map(len, filter(None, texts + titles))
        ) + _CELL_CHARACTERS * (len(texts) + 1)
        if buffer_size >= _MAX_BATCH_CHARACTERS:
            yield pa.record_batch(list(zip(*buffer)), schema=_SCHEMA)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_SCHEMA)
