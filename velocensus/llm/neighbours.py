"""Approximate nearest neighbour search by cosine similarity, using learned partitions."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocensus.llm.batches import lengths_to_offsets, index_within_group
from velocensus.llm.frames import bounded_sample
from velocensus.llm.router import Router, fit_router
from velocensus.session import register_module_by_value
from velocensus.storage.scratch import materialize

register_module_by_value(__name__)

_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 8192
# Well above the rounding difference between a cosine from a matrix product and a row-wise sum.
_ROUNDING_TOLERANCE = 1e-12


class Index(NamedTuple):
    """The router, all valid rows as ``id, vector, part``, and the row count of each partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    sample_size: int = 8192,
    recall: float = 0.97,
) -> Index:
    """Learn partitions from at most ``sample_size`` rows and assign every row to a partition.

    The sample's nearest neighbour graph is split into balanced partitions, and a classifier is
    trained to predict a vector's partition. A larger sample allows more partitions. The number of
    probes per query is tuned to reach ``recall`` on held-out sample rows.

    Rows are excluded if their key is null, or their vector is null, empty, all zeros, or contains
    a null or non-finite value. Shorter vectors are treated as zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors, key, vector)
    n_rows = valid_vectors.count()
    sample = (
        bounded_sample(valid_vectors, "id", sample_size, n_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dimensions = int(np.median(sample.value_lengths())) if len(sample) else 1
    router = fit_router(
        _to_unit_vectors(sample, dimensions), round(math.sqrt(n_rows) / 2), recall
    )

    @F.arrow_udf("int")
    def assign_partition(values: pa.Array) -> pa.Array:
        return pa.array(
            router.odds(_to_unit_vectors(values, dimensions)).argmax(axis=1), pa.int32()
        )

    indexed_rows = materialize(
        valid_vectors.withColumn("part", assign_partition("vector"))
    )
    return Index(router, indexed_rows, _partition_sizes(indexed_rows, router))


def search(
    index: Index,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    probes: int | None = None,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours found per query.

    Each query probes its most probable partitions, plus more if those hold too few rows. It is
    scored by exact double-precision cosine similarity against every row in them, except rows with
    its own key. Ties are broken by the smaller key. Each task compares about ``block_rows`` queries
    with as many rows, so skewed partitions are split rather than truncated. The search is exact
    when ``probes`` is at least the number of partitions.

    Invalid queries, as defined by ``build_index``, produce no rows. Duplicate rows count once.
    """
    router, sizes = index.router, index.sizes
    n_probes = probes or router.probes

    @F.arrow_udf("array<int>")
    def select_partitions(values: pa.Array) -> pa.Array:
        ranked = np.argsort(-router.odds(_to_unit_vectors(values, router.dimensions)))
        rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
        is_probed = ((np.arange(len(sizes)) < n_probes) | (rows_before <= k)) & (
            sizes[ranked] > 0
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_probed.sum(axis=1)), ranked[is_probed].astype("int32")
        )

    routed = materialize(
        _filter_valid_vectors(queries, key, vector).withColumn(
            "part", select_partitions("vector")
        )
    )
    query_probes = routed.withColumn("part", F.explode("part"))
    # Also split partitions over twice the mean size to avoid straggler tasks.
    row_blocks = _block_count(sizes, min(block_rows, 2 * sizes.mean() + 1))
    query_blocks = _block_count(_partition_sizes(query_probes, router), block_rows)
    tiles = _replicate_to_tiles(
        index.rows, False, row_blocks, query_blocks
    ).unionByName(_replicate_to_tiles(query_probes, True, query_blocks, row_blocks))
    candidates = tiles.groupBy("part", "row_block", "query_block").applyInArrow(
        lambda tile: _nearest_in_tile(tile, k),
        "query_id long, vec_id long, score double",
    )
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(score_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def measure_recall(
    index: Index, queries: DataFrame, k: int = 5, **columns: str
) -> float:
    """Return the recall@k of ``search`` against exact search, or 1 if there are no neighbours."""
    exact = search(index, queries, k, probes=index.router.partitions, **columns)
    approximate = search(index, queries, k, **columns).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    recall = exact.join(approximate, ["query_id", "vec_id"], "left").selectExpr(
        "nvl(avg(nvl(hit, 0)), 1)"
    )
    return recall.first()[0]


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id, vector`` for rows with a non-null key and a finite, non-zero, null-free vector.

    Spark orders NaN above infinity, so checking the largest magnitude catches both.
    """
    vectors = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    return vectors.filter(
        "id IS NOT NULL AND size(array_compact(vector)) = size(vector)"
        " AND nullif(greatest(array_max(vector), -array_min(vector)), 0) < double('inf')"
    )


def _partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _block_count(sizes: np.ndarray, block_rows: float) -> Column:
    """Return a column with the number of blocks in each row's partition."""
    counts = ", ".join(str(math.ceil(size / block_rows)) for size in sizes)
    return F.expr(f"array({counts})[part]")


def _replicate_to_tiles(
    df: DataFrame, is_query: bool, own_blocks: Column, other_blocks: Column
) -> DataFrame:
    """Hash each row to a block on its side of the join and replicate it per opposite-side block."""
    own_col, other_col = (
        ("query_block", "row_block") if is_query else ("row_block", "query_block")
    )
    return (
        df.filter(other_blocks > 0)
        .withColumns(
            {"is_query": F.lit(is_query), own_col: F.pmod(F.hash("id"), own_blocks)}
        )
        .withColumn(other_col, F.explode(F.sequence(F.lit(0), other_blocks - 1)))
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two so norms do not overflow or underflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    values = (
        pc.list_slice(vectors, 0, dimensions)
        if (lengths > dimensions).any()
        else vectors
    )
    matrix[np.arange(dimensions) < lengths[:, None]] = values.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimensions)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _nearest_in_tile(tile: pa.Table, k: int) -> pa.Table:
    vectors = tile["vector"].combine_chunks()
    matrix = _to_scaled_matrix(vectors, pc.max(vectors.value_lengths()).as_py())
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()

    # Among rows with identical vectors, only the k + 1 smallest keys can be in any query's top k.
    rows = np.flatnonzero(~is_query)
    row_bytes = matrix[rows].view(f"V{matrix[0].nbytes}").ravel()
    vector_groups = np.unique(row_bytes, return_inverse=True)[1]
    unique_pairs, first_indices = np.unique(
        np.column_stack([vector_groups, ids[rows]]), axis=0, return_index=True
    )
    rows = rows[first_indices[index_within_group(unique_pairs[:, 0]) <= k]]

    result_columns = zip(
        *_top_k_neighbours(matrix, ids, np.flatnonzero(is_query), rows, k)
    )
    return pa.table(
        [np.concatenate(chunks) for chunks in result_columns],
        ["query_id", "vec_id", "score"],
    )


def _top_k_neighbours(
    matrix: np.ndarray, ids: np.ndarray, queries: np.ndarray, rows: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select candidates by matrix product, then rescore each pair so equal vectors tie exactly."""
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    unit_vectors = (matrix[rows] / norms[rows, None]).T
    effective_k = min(k, len(rows))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        not_self = ids[batch, None] != ids[rows]
        approx_scores = np.where(
            not_self, matrix[batch] / norms[batch, None] @ unit_vectors, -np.inf
        )
        cutoff = (
            np.partition(approx_scores, -effective_k)[:, -effective_k, None]
            - _ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(not_self & (approx_scores >= cutoff))
        query_idx = batch[query_idx]
        candidate_idx = rows[candidate_idx]

        scores = np.empty(len(query_idx))
        for pair_start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            pairs = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
            scores[pairs] = (
                matrix[query_idx[pairs]] * matrix[candidate_idx[pairs]]
            ).sum(axis=1)
        scores /= norms[query_idx] * norms[candidate_idx]
        order = np.lexsort([ids[candidate_idx], -scores, query_idx])
        top_k = order[index_within_group(query_idx[order]) < k]
        yield ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k]
