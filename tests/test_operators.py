"""Test the generic operators against plain Python references, using data with one hot key."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.brute_force.common import group_by
from tests.brute_force.facts import edit_distance
from tests.brute_force.feeds import consecutive_runs
from tests.helpers import assert_same_rows, at, executed_plan, collect_rows, settings
from velocensus.operators import keyed
from velocensus.operators.as_of import as_of_join
from velocensus.operators.chains import resolve_chains
from velocensus.operators.numbering import with_position
from velocensus.operators.sequences import (
    compute_runs,
    apply_with_skew_split,
    with_adjacent_rows,
)
from velocensus.operators.spelling import match_within_one_edit

TIMELINE_SCHEMA = "key string, moment timestamp_ntz, value long"


def random_timeline(seed, size):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["b", "c"]
    minutes = sorted(rng.sample(range(2 * size), size))
    return [
        (rng.choice(keys), at(minute), rng.choice([None, 1, 1, 1, 2]))
        for minute in minutes
    ]


def test_get_latest_by_key_preserves_null_values(spark):
    versions = [("a", 1, 9, 5), ("a", 2, 0, None)]
    df = spark.createDataFrame(versions, "k string, i int, j int, v int")
    assert collect_rows(keyed.get_latest_by_key(df, ["k"], ["i"])) == [
        ("a", 2, 0, None)
    ]
    assert collect_rows(keyed.get_latest_by_key(df, ["k"], ["j", "i"])) == [
        ("a", 1, 9, 5)
    ]


def test_update_join_updates_all_matches_even_to_null(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int"
    )
    update_rows = [("a", 7, 0), ("a", None, 1), ("new", 8, 2), (None, 9, 3)]
    updates_df = spark.createDataFrame(update_rows, "k string, v int, i int")
    updated_df = keyed.update_join(
        target_df, ["k"], keyed.Updates(updates_df, "v", ["i"])
    )
    assert_same_rows(
        collect_rows(updated_df), [("a", None), ("a", None), ("b", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_allows_aqe_skew_splitting(spark, how):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    lookup_df = df.groupBy("k").agg(F.max("id").alias("last"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in executed_plan(
            keyed.lookup_join(df, lookup_df, ["k"], how)
        )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        keyed.lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_positions_are_contiguous_across_partitions(spark):
    values = sorted({n**5 for n in range(-300, 300)} | {-(2**63), 2**63 - 1})
    shuffled = [(value,) for value in random.Random(0).sample(values, len(values))]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_position(spark.createDataFrame(shuffled, "v long"), ["v"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(collect_rows(numbered_df.select("pos", "v"))) == list(
        enumerate(values)
    )


def test_adjacent_rows_are_found_across_time_buckets(spark):
    rows = random_timeline(seed=1, size=600)
    result_df = with_adjacent_rows(
        spark.createDataFrame(rows, TIMELINE_SCHEMA), ["key"], ["moment"], ["moment"]
    )
    expected = []
    for key_rows in group_by(rows, lambda row: row[0]).values():
        timestamps = [None, *(row[1] for row in key_rows), None]
        expected += zip(timestamps, timestamps[1:], timestamps[2:])
    triples_df = result_df.select("previous.moment", "moment", "following.moment")
    assert_same_rows(collect_rows(triples_df), expected)


@pytest.mark.parametrize("constant", [False, True])
def test_runs_are_merged_across_time_buckets(spark, constant):
    rows = [
        (*row[:2], 1 if constant else row[2])
        for row in random_timeline(seed=2, size=600)
    ]
    result_df = compute_runs(
        spark.createDataFrame(rows, TIMELINE_SCHEMA), ["key"], "moment", "value"
    )
    expected = [
        (key, *run)
        for key, key_rows in group_by(rows, lambda row: row[0]).items()
        for run in consecutive_runs(dict(row[1:] for row in key_rows))
    ]
    columns = ["key", "started_at", "ended_at", "value", "length"]
    assert_same_rows(result_df.select(*columns).collect(), expected)


def test_only_hot_keys_are_split(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS k")
    flagged_df = apply_with_skew_split(
        df, ["k"], lambda subset_df, is_hot: subset_df.withColumn("hot", F.lit(is_hot))
    )
    counts = {
        (row.k, row.hot): row["count"]
        for row in flagged_df.groupBy("k", "hot").count().collect()
    }
    assert counts[-1, True] == 3000 and sum(counts.values()) == 9000
    assert len(counts) == 1001 and sum(is_hot for _, is_hot in counts) < 30


def test_as_of_join_lookback_bounds_are_inclusive(spark):
    events = random_timeline(seed=3, size=400) + [(None, at(5), 1)]
    measurements = random_timeline(seed=4, size=300) + [(None, at(4), 1)]
    joined_df = as_of_join(
        spark.createDataFrame(events, TIMELINE_SCHEMA),
        spark.createDataFrame(measurements, TIMELINE_SCHEMA).toDF(
            "key", "measured_at", "measured"
        ),
        ["key"],
        "moment",
        "measured_at",
        lookback_seconds=300,
    )

    def get_latest_measurement(key, event_time):
        key_rows = [row[1:] for row in measurements if key and row[0] == key]
        recent = [
            row for row in key_rows if 0 <= (event_time - row[0]).total_seconds() <= 300
        ]
        return recent[-1] if recent else (None, None)

    assert_same_rows(
        collect_rows(joined_df),
        [(*row, *get_latest_measurement(*row[:2])) for row in events],
    )


def test_long_chain_resolves_and_long_cycle_does_not(spark):
    chain = [(n, n + 1) for n in range(300)]
    cycle = [(1000 + n, 1000 + (n + 1) % 77) for n in range(77)] + [(2000, 1000)]
    resolved_df = resolve_chains(
        spark.createDataFrame(chain + cycle, "source int, target int")
    )
    assert resolved_df.count() == len(chain + cycle)
    assert_same_rows(
        resolved_df.filter("ends").collect(),
        [(n, 300, 300 - n, True) for n, _ in chain],
    )


def test_match_within_one_edit_misses_no_words(spark):
    words = [
        "".join(letters)
        for n in range(6)
        for letters in product("ab\N{BICYCLE}", repeat=n)
    ]
    vocabulary = list(enumerate(random.Random(5).choices(words, k=25) + [""]))
    result_df = match_within_one_edit(
        spark.createDataFrame([(word,) for word in words], "word string"),
        spark.createDataFrame(vocabulary, "choice int, word string"),
    )
    best_matches = [
        (w, *min((edit_distance(w, term), n) for n, term in vocabulary)) for w in words
    ]
    assert_same_rows(
        collect_rows(result_df), [row for row in best_matches if row[1] <= 1]
    )
