"""Format and read the comma-separated text report: a header, then one line per state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.functions.numbers import format_plain, format_two_decimals

# Unlike the data lines, the header has a space after each comma.
HEADER = "State, Average Weather, Average Bikes, Total Population"

# Fields are not quoted, so any comma before the last three is part of the state name.
_FIELDS_PATTERN = r"(?s)\A(.*),([^,]*),([^,]*),([^,]*)\z"


def format_report_lines(summary_df: DataFrame) -> DataFrame:
    """Format a per-state summary as sorted lines, in one partition for single-file output."""
    line = F.concat_ws(
        ",",
        "state",
        format_plain(F.col("avg_weather")),
        format_two_decimals("avg_bikes"),
        format_plain(F.col("total_pop")),
    )
    header_df = summary_df.sparkSession.sql(
        "SELECT :header AS value", {"header": HEADER}
    )
    lines_df = summary_df.select("state", line.alias("value"))
    lines_df = lines_df.unionByName(header_df, allowMissingColumns=True)
    return (
        lines_df.repartition(1)
        .sortWithinPartitions(F.asc_nulls_first("state"))
        .select("value")
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as one row per line, extracting the formatted fields of each state."""
    lines_df = spark.read.text(path, wholetext=True).selectExpr(
        r"posexplode(split(left(value, length(value) - 1), '\n')) AS (line_no, line)"
    )
    state, weather, bikes, pop = (
        F.when(F.col("line_no") > 0, F.regexp_extract("line", _FIELDS_PATTERN, group))
        for group in range(1, 5)
    )
    return lines_df.withColumns(
        {
            "state": state,
            "avg_weather": weather.try_cast("double"),
            "bikes_text": bikes,
            "pop_text": pop,
        }
    )
