"""Per-document counts of signatures shared with other documents.

There is about one signature per two words of the corpus, too many to shuffle as individual rows.
Each task sorts the signatures of a slice of documents and emits one packet per signature range.
Duplicates within a slice are counted map-side and emitted once, which avoids skewed ranges.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.llm.batches import byte_slices, configure_arrow_batch_size
from velocensus.llm.frames import shuffle_partitions
from velocensus.llm.partenum import PartEnum, scrambled, compute_shingle_sets
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

# Bytes of input text whose signatures fit in one task.
_BYTES_PER_RANGE = 24 << 20
_RANGES_PER_CORE = 8
_COUNT_COLUMNS = ["doc_id", "parity", "shared", "needed", "n_shingles"]
_COUNT_SCHEMA = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
_PACKET_SCHEMA = f"range int, signatures array<long>, owners array<long>, tallies array<struct<{_COUNT_SCHEMA}>>"


def count_shared_signatures(docs: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return partial counts of shared signatures for a DataFrame of ``doc_id, text``.

    The output columns are ``doc_id, parity, shared, needed, n_shingles``. A document falls in at
    most two adjacent bands, distinguished by ``parity``. Per band, its ``shared`` values sum to
    the number of its signatures found in other documents, and one row holds the ``needed``
    threshold. ``n_shingles`` is set in exactly one row per input row.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_ranges = _RANGES_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        shuffle_partitions(docs), min_ranges, math.ceil(text_bytes / _BYTES_PER_RANGE)
    )

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(batch["text"][row_slice], width)
                yield _build_packets(
                    batch["doc_id"][row_slice], shingle_sets, scheme, num_ranges
                )

    # Ranges are equal in size, so use one partition each. Hash partitioning would introduce skew.
    packets = docs.mapInArrow(pack_signatures, _PACKET_SCHEMA).repartitionById(
        num_ranges, "range"
    )
    return packets.groupBy("range").applyInArrow(_count_shared_in_range, _COUNT_SCHEMA)


def _build_packets(
    doc_ids: pa.Array,
    shingle_sets: Iterator[np.ndarray],
    scheme: PartEnum,
    num_ranges: int,
) -> pa.RecordBatch:
    """Build one packet per range. Signatures already counted in ``tallies`` have a null owner."""
    doc_bands = [
        (row, None if band_index else len(shingles), *band_entry)
        for row, shingles in enumerate(shingle_sets)
        for band_index, band_entry in enumerate(scheme.sign(shingles))
    ]
    rows, sizes, bands, needed, signatures = zip(*doc_bands)
    doc_ids = doc_ids.take(np.array(rows))
    parities = np.array(bands) % 2
    owners = np.repeat(
        np.arange(len(rows)), [len(band_signatures) for band_signatures in signatures]
    )
    signature_keys = (
        scrambled(np.concatenate(signatures)).view(np.int64) & ~1 | parities[owners]
    )

    order = np.argsort(signature_keys)
    signature_keys = signature_keys[order]
    owners = owners[order]
    is_first, is_duplicate = _first_and_duplicate_masks(signature_keys)
    shared_counts = np.bincount(owners[is_duplicate], minlength=len(rows))
    partial_counts = pa.StructArray.from_arrays(
        [
            doc_ids,
            parities,
            shared_counts,
            pa.array(needed),
            pa.array(sizes, pa.int64()),
        ],
        _COUNT_COLUMNS,
    )

    range_ids = (signature_keys[is_first] >> 33) * num_ranges >> 31
    range_starts = np.flatnonzero(_first_and_duplicate_masks(range_ids)[0])
    offsets = np.append(range_starts, len(range_ids))
    count_offsets = np.arange(len(offsets)) * len(partial_counts) // len(range_starts)
    uncounted_ids = doc_ids.take(
        pa.array(owners[is_first], mask=is_duplicate[is_first])
    )
    return pa.record_batch(
        {
            "range": range_ids[range_starts].astype(np.int32),
            "signatures": pa.ListArray.from_arrays(offsets, signature_keys[is_first]),
            "owners": pa.ListArray.from_arrays(offsets, uncounted_ids),
            "tallies": pa.ListArray.from_arrays(count_offsets, partial_counts),
        }
    )


def _count_shared_in_range(packets: pa.Table) -> pa.Table:
    """Return a range's map-side counts plus counts of signatures shared across its packets."""
    signatures, owners, partial_counts = (
        pc.list_flatten(packets[name]) for name in ("signatures", "owners", "tallies")
    )
    signatures = signatures.to_numpy()
    order = np.argsort(signatures)
    shared_indices = order[_first_and_duplicate_masks(signatures[order])[1]]
    matches = pa.table(
        {
            "doc_id": owners.take(shared_indices),
            "parity": signatures[shared_indices] & 1,
        }
    ).drop_null()
    match_counts = matches.group_by(matches.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    map_side_counts = pa.table(partial_counts.flatten(), _COUNT_COLUMNS)
    tables = [map_side_counts, match_counts.rename_columns({"count_all": "shared"})]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _first_and_duplicate_masks(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of first occurrences and of all non-unique values in a sorted array."""
    boundaries = np.concatenate(
        [[True], sorted_values[1:] != sorted_values[:-1], [True]]
    )
    return boundaries[:-1], ~(boundaries[:-1] & boundaries[1:])
