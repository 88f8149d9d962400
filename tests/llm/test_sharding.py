"""Tests for rendezvous hashing: key distribution, rebalancing and slot assignment."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_worker
from velocensus.llm import queries
from velocensus.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    rendezvous_shard,
    write_shards,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = spark.range(20_000).select(
        rendezvous_shard("id", {0: 1, 3: 2.5, 7: 0.5, 9: 0})
    )
    counts = Counter(shard for (shard,) in shards.collect())
    assert counts == pytest.approx({0: 5000, 3: 12_500, 7: 2500}, rel=0.06)


def test_rebalancing_only_moves_keys_to_or_from_changed_shard(spark):
    base_weights = equal_shard_weights(8)
    layouts = [
        base_weights,
        equal_shard_weights(9),
        base_weights | {2: 0},
        base_weights | {5: 2},
    ]
    rows = (
        spark.range(9000)
        .select([rendezvous_shard("id", weights) for weights in layouts])
        .collect()
    )
    assert all(
        after_add in (before, 8) and after_reweight in (before, 5)
        for before, after_add, _, after_reweight in rows
    )
    assert all(
        (after_remove != before) == (before == 2) for before, _, after_remove, _ in rows
    )
    assert sum(row[1] == 8 for row in rows) == pytest.approx(1000, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    keys = spark.range(3000).toDF("doc_id")
    sharded_df = assign_shards(keys, equal_shard_weights(3))
    assert not uses_python_worker(sharded_df)
    assert_contiguous_slots(rows := sorted(sharded_df.collect()))
    assert rows == sorted(
        assign_shards(keys.repartition(9), equal_shard_weights(3)).collect()
    )


@pytest.mark.parametrize("tie_breakers", [[], ["key"]])
def test_handles_null_keys_skew_and_column_collisions(spark, tie_breakers):
    rows = [
        (key, n, "mine", "old")
        for n, key in enumerate([None] * 30 + [7] * 50 + [*range(70)])
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, key long, _place string, slot string"
    )
    sharded_rows = assign_shards(
        df, equal_shard_weights(4), tie_breakers=tie_breakers
    ).collect()
    assert_contiguous_slots(sharded_rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 71
    assert sorted((row.key, row["_place"]) for row in sharded_rows) == [
        (n, "mine") for n in range(150)
    ]


def test_handles_empty_input_and_rejects_all_zero_weights(spark):
    assert assign_shards(documents(spark, []), equal_shard_weights(2)).collect() == []
    with pytest.raises(ValueError):
        rendezvous_shard("doc_id", {0: 0})


def test_written_shards_are_in_slot_order(spark, output_dir):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), equal_shard_weights(3)),
        output_dir,
    )
    folders = list(Path(output_dir).glob("shard=*"))
    assert len(folders) == 3
    for folder in folders:
        files = sorted(folder.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_shard_manifest_handles_edge_case_texts(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.document_shards(spark, str(tmp_path)).collect())
    data = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [(row["size"], row.text_crc32) for row in rows] == [
        (len(d) + 1, crc32(d)) for d in data
    ]
    assert all(
        0 <= row.shard < 16 and row.grown_shard in (row.shard, 16) for row in rows
    )
    assert_contiguous_slots(rows)
