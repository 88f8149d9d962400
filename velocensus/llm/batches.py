"""Arrow helpers that limit the memory usage of Python tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from velocensus.session import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a byte limit.

    Each batch has several off-heap copies, and a text batch is tens of MB by default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def byte_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at row boundaries into slices of about ``size`` bytes to bound memory usage."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // size, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)])]


def text_slices(
    batches: Iterable[pa.Array], size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield a task's text batches in size-bounded slices, replacing nulls with empty strings."""
    _release_freed_memory()
    for texts in batches:
        for row_slice in byte_slices(texts, size):
            yield texts[row_slice].fill_null("")
    _release_freed_memory()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def index_within_group(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based index among equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def _release_freed_memory() -> None:
    """Release unused pool memory, or reused workers would retain each allocator's peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
