"""The fact table maintained by the streaming jobs.

Each row also records its lineage: the page row that listed the city, and the responses that
supplied its two measures. When versions of a row are merged, each value is taken from the version
with the latest source, which makes merges safe for late, duplicate and replayed input. Rows
written by a batch job have null lineage, so any value with lineage takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus import schemas
from velocensus.storage.tables import KeyedOutput

# Size of the id range in each partition. Changing it requires rewriting existing tables.
IDS_PER_PARTITION = 1 << 20
# A batch with more rows than this would match nearly every file, so pushdown would not help.
_MAX_PUSHDOWN_VALUES = 200

_RESPONSE_TYPE = "STRUCT<fetched_at: TIMESTAMP_NTZ, response_id: BIGINT>"
_LINEAGE_COLUMN_TYPES = {
    "listing": "STRUCT<page_id: BIGINT, row_idx: INT, city_key: STRING>",
    "weather_source": _RESPONSE_TYPE,
    "bikes_source": _RESPONSE_TYPE,
}


def with_lineage_columns(facts_df: DataFrame) -> DataFrame:
    """Select the fact and lineage columns, filling missing lineage columns with null."""
    lineage_exprs = [
        name if name in facts_df.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _LINEAGE_COLUMN_TYPES.items()
    ]
    return facts_df.selectExpr(*schemas.FACT_COLUMNS, *lineage_exprs)


def prune_facts_for_batch(
    facts_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Return facts that may match a batch on ``join_key``. Small batches skip most files."""
    key_rows = (
        batch_df.select(join_key).dropna().limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    )
    if len(key_rows) > _MAX_PUSHDOWN_VALUES:
        return facts_df
    key_values = [value for (value,) in key_rows]
    # Joins treat 0.0 and -0.0 as equal, but pushed-down file filters do not.
    return (
        facts_df
        if 0 in key_values
        else facts_df.filter(F.col(join_key).isin(key_values))
    )


def _merge_latest_values(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy("id").agg(
        F.expr("max(struct(listing, city, state_id, lon, lat, pop)) AS listed"),
        F.expr("max(struct(weather_source, weather)) AS measured"),
        F.expr("max(struct(bikes_source, bikes)) AS counted"),
    )
    return with_lineage_columns(
        latest_df.selectExpr("id", "listed.*", "measured.*", "counted.*")
    )


LIVE_FACTS = KeyedOutput(
    "city_facts",
    ", ".join(
        [schemas.TABLES["city_facts"], *map(" ".join, _LINEAGE_COLUMN_TYPES.items())]
    ),
    _merge_latest_values,
    part=lambda: F.expr(f"id DIV {IDS_PER_PARTITION}"),
    looked_up_by=["city", "lat"],
)
