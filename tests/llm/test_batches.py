"""Tests for the size limits on batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import executed_plan
from tests.llm.corpus import documents, prose
from velocensus.llm.batches import SLICE_BYTES, configure_arrow_batch_size, text_slices
from velocensus.llm.partenum import PartEnum
from velocensus.llm.signature_counts import count_shared_signatures

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_keep_every_text_whole_and_in_order():
    texts = ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]
    slices = text_slices([pa.array(texts), pa.array([], pa.string())], size=10)
    assert [batch.to_pylist() for batch in slices] == [
        ["a" * 6, "", "b" * 6],
        ["c" * 50],
        ["", "d"],
    ]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session, length = spark.newSession(), 100_000
    configure_arrow_batch_size(session)

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = session.range(100, numPartitions=1).selectExpr(
        f"rpad(string(id), {length}) AS text"
    )
    sizes = [size for (size,) in texts_df.select(batch_bytes("text")).collect()]
    assert len(sizes) == 100
    assert max(sizes) < SLICE_BYTES + 2 * length


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "16m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "16m"


def test_signatures_are_shuffled_once_by_partition_id(spark):
    docs = documents(spark, [prose(seed, 100) for seed in range(5)])
    plan = executed_plan(count_shared_signatures(docs, 5, PartEnum(0.8)))
    assert (
        plan.count("Exchange")
        == plan.count("Exchange shufflepartitionidpassthrough")
        == 1
    )
