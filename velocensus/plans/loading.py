"""Load logic for the state dimension and the city fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.operators.numbering import with_position
from velocensus.schemas import CITY_STATE_KEYS, FACT_COLUMNS

# Rank states by first appearance. This unpartitioned window only receives distinct state codes.
_FIRST_SEEN_RANK_EXPR = "row_number() OVER (ORDER BY first_seen NULLS LAST)"


def assign_state_ids(cities: DataFrame, order: str) -> DataFrame:
    """Assign zero-based ids to the distinct states, by first appearance in ``order``."""
    return _first_seen_by_state(cities, order).selectExpr(
        f"{_FIRST_SEEN_RANK_EXPR} - 1L AS id", "state"
    )


def upsert_states(states: DataFrame, cities: DataFrame, order: str) -> DataFrame:
    """Add missing states to the dimension with ids after its maximum, flagged by ``is_new``."""
    new_states = _first_seen_by_state(cities, order).join(states, "state", "left_anti")
    next_id_expr = f"zeroifnull(max(stored_id) OVER ()) + {_FIRST_SEEN_RANK_EXPR}"
    return (
        states.withColumnRenamed("id", "stored_id")
        .unionByName(new_states, allowMissingColumns=True)
        .selectExpr(
            f"coalesce(stored_id, {next_id_expr}) AS id",
            "state",
            "stored_id IS NULL AS is_new",
        )
    )


def insert_states_by_position(
    states: DataFrame, cities: DataFrame, order: str
) -> DataFrame:
    """Add the ``assign_state_ids`` rows whose id is not in the dimension, flagged by ``is_new``."""
    new_states = assign_state_ids(cities, order).join(states, "id", "left_anti")
    return states.selectExpr("*", "false AS is_new").union(
        new_states.selectExpr("*", "true AS is_new")
    )


def _first_seen_by_state(cities: DataFrame, order: str) -> DataFrame:
    return cities.groupBy("state").agg(F.min(order).alias("first_seen"))


def with_state_id(
    cities: DataFrame, states: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``state_id``. Cities with an unknown state are dropped, or raise if ``strict``."""
    # The positional load can give a state two ids, so deduplicate to avoid join fan-out.
    state_ids = states.groupBy("state").agg(F.min("id").alias("state_id"))
    if not strict:
        return lookup_join(cities, state_ids, ["state"], "inner")
    required_state_id = F.expr(
        "coalesce(state_id, raise_error(concat('No id for the state ', state)))"
    )
    return lookup_join(cities, state_ids, ["state"]).withColumn(
        "state_id", required_state_id
    )


def build_fact_rows(records: DataFrame, id_of_first: int) -> DataFrame:
    """Convert records with a ``state_id`` to unenriched fact rows, with ids offset from ``pos``."""
    return with_null_measures(
        records.withColumn("id", F.col("pos") + id_of_first)
    ).select(*FACT_COLUMNS)


def with_null_measures(cities: DataFrame) -> DataFrame:
    """Add null capacity and temperature columns."""
    return cities.selectExpr("*", "bigint(NULL) AS bikes", "double(NULL) AS weather")


def build_next_batch(
    records: DataFrame,
    states: DataFrame,
    stored_row_count: int,
    max_id: int,
    batch_size: int,
) -> DataFrame:
    """Build the next batch of fact rows to append.

    The stored row count is the offset into the records, which is only correct while the source
    pages keep their order. ``merge_cities`` does not have this limitation.
    """
    batch = records.filter(
        F.col("pos").between(stored_row_count, stored_row_count + batch_size - 1)
    )
    return build_fact_rows(with_state_id(batch, states), max_id + 1 - stored_row_count)


def merge_cities(
    facts: DataFrame, records: DataFrame, states: DataFrame, max_id: int
) -> DataFrame:
    """Upsert records into the fact table by city and state, tagging each row with an ``action``."""
    scraped = records.select("city", "state", "pos", "lon", "lat", "pop")
    scraped = with_state_id(
        get_latest_by_key(scraped, ["city", "state"], ["pos"]), states
    )

    updates = scraped.selectExpr(*CITY_STATE_KEYS, "struct(lon, lat, pop) AS new")
    merged_columns = {
        name: F.coalesce(f"new.{name}", name) for name in ("lon", "lat", "pop")
    }
    action = F.expr("""CASE WHEN new IS NULL THEN 'unlisted'
                WHEN lon = new.lon AND lat = new.lat AND pop = new.pop THEN 'unchanged'
                ELSE 'updated' END""")
    existing_rows = (
        lookup_join(facts, updates, CITY_STATE_KEYS)
        .withColumn("action", action)
        .withColumns(merged_columns)
    )

    existing_keys = facts.select(*CITY_STATE_KEYS).distinct()
    unmatched = lookup_join(scraped, existing_keys, CITY_STATE_KEYS, "left_anti")
    inserted_rows = build_fact_rows(with_position(unmatched, ["pos"]), max_id + 1)
    return existing_rows.drop("new").unionByName(
        inserted_rows.withColumn("action", F.lit("inserted"))
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate by city and state, keeping the lowest id and the latest non-null values.

    ``copies`` is the number of input rows for each key.
    """
    return (
        facts.groupBy(*CITY_STATE_KEYS)
        .agg(
            F.expr("min(id) AS id"),
            F.expr(
                "max_by(lon, id) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS lon"
            ),
            F.expr(
                "max_by(lat, id) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS lat"
            ),
            F.expr("max_by(bikes, id) FILTER (WHERE bikes IS NOT NULL) AS bikes"),
            F.expr("max_by(pop, id) FILTER (WHERE pop IS NOT NULL) AS pop"),
            F.expr("max_by(weather, id) FILTER (WHERE weather IS NOT NULL) AS weather"),
            F.expr("count(*) AS copies"),
        )
        .select(*FACT_COLUMNS, "copies")
    )
