"""Stream city list pages into the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.functions.text import city_part, state_part
from velocensus.operators.keyed import get_latest_by_key
from velocensus.operators.numbering import with_position
from velocensus.plans.loading import with_null_measures, with_state_id
from velocensus.plans.scrape import validate_rows, get_rejected_rows
from velocensus.session import run_concurrently
from velocensus.storage.live_facts import (
    LIVE_FACTS,
    prune_facts_for_batch,
    with_lineage_columns,
)
from velocensus.storage.scratch import materialize
from velocensus.storage.tables import MergedTable
from velocensus.streaming.runner import TriggerConfig, StreamRun

_PAGE_ORDER = ["page_id", "row_idx"]


def stream_city_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert cities into an initially empty fact table as list pages arrive.

    A city keeps its original id and takes the values of its last row in page order, regardless of
    arrival order. Rejected rows and cities with an unknown state are quarantined.
    """
    run = StreamRun(spark, input_dir, output_dir, "city_load", trigger)
    states_df = run.inputs.states()
    fact_table = run.output(LIVE_FACTS)

    def process_batch(pages_df: DataFrame) -> None:
        validated_df = materialize(validate_rows(pages_df))
        accepted_df = validated_df.filter("reason IS NULL").select(
            "city_key",
            state_part("city_key").alias("state"),
            *_PAGE_ORDER,
            "lon",
            "lat",
            "pop"
        )
        cities_df = get_latest_by_key(
            with_state_id(accepted_df, states_df), ["city_key"], _PAGE_ORDER
        )
        run_concurrently(
            spark,
            lambda: fact_table.merge(_assign_fact_ids(cities_df, fact_table)),
            lambda: run.set_aside("page_rows", get_rejected_rows(validated_df)),
            lambda: run.set_aside(
                "unknown_states", accepted_df.join(states_df, "state", "left_anti")
            ),
        )

    run.process(*run.follow("city_pages"), process_batch)
    return fact_table.read().select(
        "listing.city_key", "id", "city", "state_id", "lon", "lat", "pop"
    )


def _assign_fact_ids(cities_df: DataFrame, fact_table: MergedTable) -> DataFrame:
    """Reuse the ids of existing cities and assign sequential ids to new ones, in page order."""
    last_partition_df = fact_table.read_unresolved(
        parts=sorted(fact_table.parts_since())[-1:]
    )
    max_id, has_external_rows = last_partition_df.selectExpr(
        "zeroifnull(max(id))", "any(listing IS NULL)"
    ).first()
    if has_external_rows:
        raise ValueError("The fact table holds rows that this stream did not load.")
    cities_df = materialize(cities_df.withColumn("city", city_part("city_key")))
    stored_df = prune_facts_for_batch(
        fact_table.read_unresolved(), cities_df, "city"
    ).select("listing.city_key", "id")
    existing_ids_df = stored_df.join(cities_df, "city_key", "left_semi").distinct()
    new_first_order = [F.col("id").isNotNull(), *_PAGE_ORDER]
    numbered_df = with_position(
        cities_df.join(existing_ids_df, "city_key", "left"), new_first_order
    )
    identity_columns = {
        "id": F.coalesce("id", F.col("pos") + (max_id + 1)),
        "listing": F.struct(*_PAGE_ORDER, "city_key"),
    }
    return with_lineage_columns(
        with_null_measures(numbered_df.withColumns(identity_columns))
    )
