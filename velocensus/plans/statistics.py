"""Correlations, quantiles and samples of the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocensus.plans.reports import aggregate_state_metrics, with_state

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_correlations(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Correlate and regress capacity on population and temperature, at state and city grain."""
    state_metrics = aggregate_state_metrics(facts, states).selectExpr(
        "total_pop AS pop", "avg_weather AS weather", "avg_bikes AS bikes"
    )
    return _fit_trend_lines(state_metrics, "state").unionByName(
        _fit_trend_lines(facts, "city")
    )


def _fit_trend_lines(observations: DataFrame, grain: str) -> DataFrame:
    """Return one row of regression statistics per factor, even for empty input.

    Constant columns are detected by comparing min and max, which are exact, unlike the variance.
    """

    def build_moments_sql(factor: str) -> str:
        non_null_filter = f"FILTER (WHERE {factor} IS NOT NULL AND bikes IS NOT NULL)"
        return f"""named_struct(
            'factor', '{factor}',
            'points', count(*) {non_null_filter},
            'x_varies', min({factor}) {non_null_filter} < max({factor}) {non_null_filter},
            'y_varies', min(bikes) {non_null_filter} < max(bikes) {non_null_filter},
            'mean_x', avg({factor}) {non_null_filter},
            'mean_y', avg(bikes) {non_null_filter},
            'var_x', var_pop({factor}) {non_null_filter},
            'var_y', var_pop(bikes) {non_null_filter},
            'covariance', covar_pop({factor}, bikes))"""

    return (
        observations.selectExpr(
            f"array({build_moments_sql('pop')}, {build_moments_sql('weather')}) AS factors"
        )
        .selectExpr("inline(factors)")
        .withColumn(
            "slope", F.expr("if(x_varies, try_divide(covariance, var_x), NULL)")
        )
        .selectExpr(
            f"'{grain}' AS grain",
            "factor",
            "points",
            "if(y_varies, slope * sqrt(try_divide(var_x, var_y)), NULL) AS correlation",
            "slope",
            "mean_y - slope * mean_x AS intercept",
        )
    )


def compute_state_quantiles(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of each measure per state."""
    measures = with_state(facts, states).unpivot(
        "state", ["weather", "bikes", "pop"], "measure", "x"
    )
    quantiles = (
        measures.filter("x IS NOT NULL")
        .groupBy("state", "measure")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("x", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return quantiles.selectExpr(
        "state", "measure", "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def sample_per_state(
    facts: DataFrame, states: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Draw a simple random sample of each state's fully enriched cities, with design weights.

    Rows are ranked by a hash of the seed and id, so the sample is independent of partitioning.
    """
    eligible = with_state(facts, states).filter(
        "pop IS NOT NULL AND weather IS NOT NULL AND bikes IS NOT NULL"
    )
    eligible_counts = eligible.groupBy("state").agg(F.count("*").alias("eligible"))
    # Spark pushes the rank limit down into each task before shuffling by state.
    sample_window = Window.partitionBy("state").orderBy("lot", "id")
    sampled = (
        eligible.withColumn("lot", F.xxhash64(F.lit(seed), "id"))
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= sample_size)
    )
    return sampled.join(eligible_counts, "state").selectExpr(
        "state",
        "row_number() OVER (PARTITION BY state ORDER BY id) AS draw_no",
        "id",
        "pop",
        "weather",
        "bikes",
        f"eligible / least(eligible, {sample_size}) AS weight",
    )
