"""Exact Jaccard self-join on word shingles, using PartEnum signatures to generate candidates.

1. Prune documents that share too few signatures with the rest of the corpus. This removes nearly
   all documents that have no near duplicate.
2. Deduplicate identical shingle sets among the remaining documents.
3. Apply prefix filtering: drop as many of each set's most frequent signatures as is safe. The
   smallest set id with a signature is its ``leader``, and sets with the same leader form a
   candidate group. Any two similar sets share a group, and each set is shuffled once per leader
   rather than once per signature.
4. Compare the sets in each candidate group exactly, in blocks of bounded size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocensus.llm.batches import byte_slices, text_slices
from velocensus.llm.components import connected_components
from velocensus.llm.frames import (
    prompt_shuffle_cleanup,
    unique_column_name,
    with_lookup_value,
)
from velocensus.llm.partenum import PartEnum, compute_shingle_sets
from velocensus.llm.signature_counts import count_shared_signatures
from velocensus.operators.keyed import lookup_join
from velocensus.session import register_module_by_value
from velocensus.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

register_module_by_value(__name__)

BLOCK_SHINGLES = 1 << 20
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 640
# Broadcast up to this many ids when joining to the texts; above it, use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


class SimilarPairs(NamedTuple):
    """``links`` between representative documents, and ``copies`` with identical shingle sets."""

    links: DataFrame
    copies: DataFrame


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds the 64-bit
    hashes of its distinct ``width``-word shingles; a shorter document forms a single shingle. Two
    documents share an edge if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component.

    The result is exact without materializing all pairs. A large candidate group is first compared
    within each block. Only the sets left outside its largest component are then compared with all
    blocks, so a very large cluster of near duplicates takes linear time.

    Null, empty and blank texts have an empty set and match nothing. The key must be an integer.
    Rows with the same key are treated as one document with the union of their edges, and rows
    with a null key have no component.
    """
    scheme = PartEnum(threshold)

    def compute_components() -> DataFrame:
        sizes, sets, duplicates = _distinct_sets(docs, key, text, width, scheme)
        members, max_blocks = _build_candidate_groups(sets, scheme, block_shingles)

        def find_spanning_edges(tiles: DataFrame) -> DataFrame:
            return _compare_tiles(
                tiles, sets, scheme, _spanning_edges, "a long, b long"
            )

        components = connected_components(
            find_spanning_edges(_single_block_tiles(members)).union(duplicates)
        )
        if max_blocks > 1:
            flagged, n_outside = _flag_outside_largest_component(
                members.filter("blocks > 1"), components
            )
            if n_outside:
                cross_block_edges = find_spanning_edges(
                    _block_pair_tiles(flagged, block_shingles)
                )
                components = connected_components(cross_block_edges.union(components))
        return _with_component(sizes, components)

    with prompt_shuffle_cleanup(docs):
        return materialize_with_cleanup(compute_components)


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return every edge of the ``similarity_groups`` graph. Suitable only if clusters are small.

    ``copies`` has ``doc_id, first_id`` for each document with the same shingle set as a smaller id.
    ``links`` has ``doc_id, other_id, similarity`` for each similar pair of distinct sets, each
    represented by its smallest document id.
    """
    scheme = PartEnum(threshold)
    _, sets, duplicates = _distinct_sets(docs, key, text, width, scheme)
    members, _ = _build_candidate_groups(sets, scheme, block_shingles)
    tiles = _block_pair_tiles(members.withColumn("stray", F.lit(True)), block_shingles)
    schema = "doc_id long, other_id long, similarity double"
    return SimilarPairs(
        _compare_tiles(tiles, sets, scheme, _all_edges, schema).distinct(), duplicates
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first row of each ``similarity_groups`` cluster, ordered by key and then text.

    Rows with a null key or no words belong to no cluster and are kept.
    """
    groups = similarity_groups(docs, width, threshold, key=key, text=text).dropna()
    is_representative = F.expr("any(doc_id = component_id)").alias("value")
    key_stats = groups.groupBy(F.col("doc_id").alias("key")).agg(
        is_representative, F.count("*").alias("rows")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter("NOT value OR rows > 1"),
        ids=F.count("*"),
        repeats=F.bool_or("value"),
    )
    keep_col = unique_column_name(docs, "_stays")
    flagged = with_lookup_value(
        docs,
        F.col(key).cast("long"),
        _broadcast_if_small(duplicate_keys, metrics["ids"]),
        keep_col,
    )
    unique_docs = flagged.filter(F.isnull(keep_col)).drop(keep_col)
    if not metrics["repeats"]:
        return unique_docs
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(text))
    return unique_docs.union(
        flagged.filter(keep_col)
        .withColumn(keep_col, row_number)
        .filter(f"{keep_col} = 1")
        .drop(keep_col)
    )


def _broadcast_if_small(ids: DataFrame, count: int) -> DataFrame:
    return F.broadcast(ids) if count <= MAX_BROADCAST_IDS else ids


def _distinct_sets(
    docs: DataFrame, key: str, text: str, width: int, scheme: PartEnum
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle count, the distinct candidate sets, and their exact duplicates."""
    if width < 1:
        raise ValueError("A shingle has at least one word.")
    texts = docs.select(
        F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    signature_counts = materialize(count_shared_signatures(texts, width, scheme))
    is_candidate = F.expr("sum(shared) >= min(needed)").alias("enough")
    candidate_ids, metrics = materialize_with_metrics(
        signature_counts.groupBy("doc_id", "parity")
        .agg(is_candidate)
        .filter("enough")
        .select("doc_id"),
        ids=F.count("*"),
    )

    @F.arrow_udf("binary")
    def pack_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_slices(batches):
            yield pa.array(
                [shingles.tobytes() for shingles in compute_shingle_sets(chunk, width)],
                pa.binary(),
            )

    shingled = materialize(
        texts.join(_broadcast_if_small(candidate_ids, metrics["ids"]), "doc_id", "semi")
        .select("doc_id", pack_shingle_sets("text").alias("shingles"))
        .withColumn(
            "digest",
            F.expr("if(length(shingles) > 0, unhex(sha2(shingles, 256)), NULL)"),
        )
    ).dropna()
    sets = materialize(
        shingled.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    representatives = sets.selectExpr("digest", "doc_id AS first_id")
    duplicates = lookup_join(shingled, representatives, ["digest"], "inner").filter(
        "doc_id != first_id"
    )
    sizes = signature_counts.filter("n_shingles IS NOT NULL").select(
        "doc_id", "n_shingles"
    )
    return sizes, sets, duplicates.select("doc_id", "first_id")


def _build_candidate_groups(
    sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> tuple[DataFrame, int]:
    """Return the members of each candidate group and the maximum block count of any group.

    Member rows include ``leader, set_id, doc_id, weight, anchor, blocks``. Prefix filtering is
    safe because two sets that share ``needed`` signatures still share the rarest of them after
    each drops its ``needed - 1`` most frequent.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in byte_slices(batch["shingles"]):
                records = [
                    (
                        row_index,
                        max(len(shingles), _MIN_WEIGHT),
                        band,
                        min_shared,
                        values.view(np.int64),
                    )
                    for row_index, shingles in enumerate(
                        _unpack_sets(batch["shingles"][chunk]), chunk.start
                    )
                    for band, min_shared, values in scheme.sign(shingles)
                ]
                row_indices, *columns = map(pa.array, zip(*records))
                ids = [batch[name].take(row_indices) for name in ("set_id", "doc_id")]
                yield pa.record_batch([*ids, *columns], [*long_cols, "signature"])

    long_cols = ["set_id", "doc_id", "weight", "band", "needed"]
    schema = ", ".join(
        [*(f"{name} long" for name in long_cols), "signature array<long>"]
    )
    band_signatures = materialize(
        sets.select("set_id", "doc_id", "shingles").mapInArrow(
            compute_signatures, schema
        )
    )
    signatures = band_signatures.withColumn("signature", F.explode("signature"))
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("leader"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("holders"), "signature"
    )
    candidates = materialize(
        lookup_join(signatures, shared_signatures, ["signature"], "inner")
        .repartition("set_id")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= needed")
        .select("leader", "set_id", "doc_id", "weight")
        .distinct()
    )
    group_sizes = candidates.groupBy("leader").agg(
        F.count("*").alias("members"),
        F.min("set_id").alias("anchor"),
        F.expr(f"least(ceil(sum(weight) / {block_shingles}), count(*))").alias(
            "blocks"
        ),
    )
    members, metrics = materialize_with_metrics(
        lookup_join(candidates, group_sizes.filter("members > 1"), ["leader"], "inner"),
        most=F.max("blocks"),
    )
    return members, metrics["most"] or 0


def _single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Replicating the anchor to all blocks usually connects them."""
    block_expr = "pmod(xxhash64(leader, set_id), blocks)"
    tiles_expr = f"if(set_id = anchor, sequence(0, blocks - 1), array({block_expr}))"
    return members.selectExpr("leader", "set_id", f"explode({tiles_expr}) AS tile")


def _flag_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, int]:
    """Flag as ``stray`` and count the members outside their candidate group's largest component."""
    labelled = _with_component(members, components)
    component_sizes = labelled.groupBy("leader", "component_id").count()
    largest = component_sizes.groupBy("leader").agg(
        F.expr("max(struct(count, component_id)) AS main")
    )
    flagged = lookup_join(labelled, largest, ["leader"]).selectExpr(
        "leader",
        "set_id",
        "weight",
        "blocks",
        "component_id != main.component_id AS stray",
    )
    flagged, metrics = materialize_with_metrics(flagged, strays=F.count_if("stray"))
    return flagged, metrics["strays"]


def _block_pair_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing each block of ``stray`` members with every other block in its group.

    Groups with no ``stray`` members produce no tiles.
    """

    def block_count_expr(predicate: str) -> str:
        return f"least(ceil(sum(if({predicate}, weight, 0)) / {block_shingles}), count_if({predicate}))"

    block_counts = members.groupBy("leader").agg(
        F.expr(block_count_expr("stray")).alias("loose"),
        F.expr(f"{block_count_expr('stray')} + {block_count_expr('NOT stray')}").alias(
            "total"
        ),
    )
    block_expr = "if(stray, pmod(xxhash64(set_id), loose), loose + pmod(xxhash64(set_id), total - loose))"
    return (
        lookup_join(members, block_counts.filter("loose > 0"), ["leader"], "inner")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(stray, total, loose) - 1))")
        )
        .filter("other != block OR total = 1")
        .selectExpr(
            "leader",
            "set_id",
            "least(block, other) * total + greatest(block, other) AS tile",
        )
    )


def _compare_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    build_edges: Callable[..., dict],
    schema: str,
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = _unpack_sets(tile["shingles"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return pa.table(
            build_edges(tile["doc_id"].to_numpy(), sizes, *scheme.compare(shingle_sets))
        )

    tiles_with_shingles = tiles.join(
        sets.select("set_id", "doc_id", "shingles"), "set_id"
    )
    return tiles_with_shingles.groupBy("leader", "tile").applyInArrow(
        compare_tile, schema
    )


def _unpack_sets(sets: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in sets.to_pylist()]


def _spanning_edges(ids: np.ndarray, _sizes, similar: np.ndarray, _common) -> dict:
    """Return an edge from each set to the root of its connected component within the tile."""
    roots = np.full(len(ids), -1)
    for root in range(len(ids)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(similar[frontier].any(axis=0) & (roots < 0))
    is_non_root = ids != ids[roots]
    return {"a": ids[is_non_root], "b": ids[roots][is_non_root]}


def _all_edges(
    ids: np.ndarray, sizes: np.ndarray, similar: np.ndarray, common: np.ndarray
) -> dict:
    left, right = np.nonzero(similar & (ids[:, None] < ids))
    overlap = common[left, right]
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return {"doc_id": ids[left], "other_id": ids[right], "similarity": similarity}


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = with_lookup_value(
        df, F.col("doc_id"), components.toDF("key", "value"), "component_id"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
