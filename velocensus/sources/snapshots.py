"""Parse and serialise snapshots: label-to-number JSON objects in which key order matters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.errors import DataQualityError
from velocensus.operators.keyed import deduplicate_keeping_first_position
from velocensus.operators.numbering import with_position
from velocensus.sources.json_bodies import with_ordered_pairs


def parse_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Add an ``entries`` array of label and capacity to each snapshot, null if parsing fails."""
    entries = "CAST(pairs AS ARRAY<STRUCT<label: STRING, capacity: BIGINT>>) AS entries"
    return with_ordered_pairs(snapshots_df, "bigint").selectExpr(
        *snapshots_df.columns, entries
    )


def explode_label_capacities(documents_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the ``entries`` of each document, identified by ``keys``, into one row per label.

    Repeated labels are deduplicated rather than summed, keeping the last ``capacity`` and the
    first position. ``pos`` is the label's zero-based index within its document.
    """
    entries_df = documents_df.selectExpr(
        *keys, "posexplode(entries) AS (place, entry)"
    ).select(*keys, "place", "entry.label", "entry.capacity")
    pos = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY place) - 1 AS pos"
    )
    labels_df = deduplicate_keeping_first_position(
        entries_df, [*keys, "label"], "place"
    )
    return labels_df.selectExpr(*keys, "label", pos, "capacity")


def capacity_snapshots(polls_df: DataFrame) -> DataFrame:
    """Convert assessed polls, at most one per feed, to rows of the snapshot table."""
    # A poll's labels come from one response body, so it is safe to collect them into one row.
    sorted_pairs = (
        "array_sort(collect_list(struct(pos, struct(label, capacity) AS pair))).pair"
    )
    body = F.expr(f"to_json(map_from_entries({sorted_pairs})) AS body")
    bodies_df = (
        explode_label_capacities(polls_df, ["feed_id"]).groupBy("feed_id").agg(body)
    )
    return polls_df.join(bodies_df, "feed_id", "left").selectExpr(
        "feed_id", "fetched_at AS saved_at", "coalesce(body, '{}') AS body"
    )


def format_weather_snapshot_lines(cities_df: DataFrame) -> DataFrame:
    """Return the lines of a JSON object mapping ``city_key`` to ``temperature``, in ``pos`` order.

    One city per line allows the object to be written in parallel. A large object is split across
    part files, which form the complete JSON when concatenated in file name order.
    """
    valid_df = cities_df.filter("temperature IS NOT NULL")
    max_pos = valid_df.selectExpr("zeroifnull(max(pos))").first()[0]
    member = "btrim(to_json(map(city_key, temperature)), '{}')"
    members_df = valid_df.selectExpr(
        "pos", f"concat('    ', {member}, if(pos < {max_pos}, ',', ''))"
    )
    braces_df = cities_df.sparkSession.range(1).selectExpr(
        f"stack(2, -1L, '{{', {max_pos + 1}L, '}}')"
    )
    return (
        members_df.union(braces_df).toDF("pos", "value").orderBy("pos").select("value")
    )


def parse_weather_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Add ``pairs``, null unless the body is one complete object of finite numbers and nulls."""
    has_overflow = "exists(pairs, pair -> abs(pair.value) <=> double('inf'))"
    finite_pairs = F.expr(f"if({has_overflow}, NULL, pairs)")
    return with_ordered_pairs(snapshots_df, "double").withColumn("pairs", finite_pairs)


def read_weather_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a weather snapshot as ``city_key``, ``pos`` and ``temperature``; raise if malformed.

    A snapshot with one city per line may span multiple files and is read in parallel. Any other
    layout must be a single file. Duplicate keys keep their last value and first position.
    """
    parsed_df = _read_member_lines(spark, path)
    if parsed_df is None:
        files_df = spark.read.text(path, wholetext=True).selectExpr(
            "0 AS line", "value AS body"
        )
        parsed_df = parse_weather_snapshots(files_df)
        if tuple(parsed_df.selectExpr("count(*)", "count(pairs)").first()) != (1, 1):
            raise DataQualityError(
                f"{path} is not one whole JSON object of temperatures."
            )
    members_df = parsed_df.selectExpr(
        "line", "posexplode(pairs) AS (at, pair)"
    ).selectExpr(
        "pair.key AS city_key", "struct(line, at) AS place", "pair.value AS temperature"
    )
    cities_df = with_position(
        deduplicate_keeping_first_position(members_df, ["city_key"], "place"), ["place"]
    )
    return cities_df.select("city_key", "pos", "temperature")


def _read_member_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Parse ``pairs`` per ``line``; return None unless brace lines enclose whole JSON members."""
    lines_df = spark.read.text(path).selectExpr(
        "trim(value) AS text",
        "struct(_metadata.file_path, _metadata.file_block_start,"
        " monotonically_increasing_id()) AS at",
    )
    numbered_df = with_position(lines_df, ["at"], "line")
    last_line = numbered_df.count() - 1
    member = f"if(line = {last_line - 1}, text, if(endswith(text, ','), left(text, length(text) - 1), ''))"
    parsed_df = parse_weather_snapshots(
        numbered_df.withColumn("body", F.expr(f"'{{' || {member} || '}}'"))
    )
    is_valid_line = f"""CASE line WHEN 0 THEN text = '{{' WHEN {last_line} THEN text = '}}'
                             ELSE pairs IS NOT NULL AND size(pairs) > 0 END"""
    return (
        parsed_df
        if last_line > 0 and parsed_df.filter(f"NOT {is_valid_line}").isEmpty()
        else None
    )
