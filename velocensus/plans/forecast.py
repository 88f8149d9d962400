"""Forecast a station's free bikes at its next reading.

Availability varies with the time of day, so each station gets a daily profile: a sine wave around
its mean. A single regression over all stations then estimates how closely the count follows that
profile and how quickly the effect of the previous reading decays. Both are trained only on data
before the test day, using aggregates, so no station's history is ever collected in one place.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.clock import HOUR, day_fraction, seconds_between
from velocensus.operators.keyed import skew_aware_lookup_join
from velocensus.operators.sequences import measure_key_skew
from velocensus.plans.models import FitResult
from velocensus.schemas import STATION_KEYS
from velocensus.sources.readings import with_previous_reading
from velocensus.storage.scratch import materialize, materialize_with_metrics

# Time constant for the exponential decay of the previous reading's effect.
DECAY_SECONDS = 3 * HOUR
# The ridge penalty that flattens the profile of a station with few readings.
PROFILE_RIDGE_PENALTY = 1.0

_FEATURES = ["swing", "pull", "swing * fade", "pull * fade"]


def forecast_availability(readings: DataFrame) -> FitResult:
    """Forecast the last logged day and report the RMSE alongside a last-value baseline."""
    reading_pairs, metrics = materialize_with_metrics(
        _pair_consecutive_readings(readings), last_day=F.max("day")
    )
    is_training = F.col("day") < F.lit(metrics["last_day"])
    profiles = materialize(_fit_daily_profiles(reading_pairs.filter(is_training)))

    current_seasonal = "(sine * sin(angle) + cosine * cos(angle))"
    previous_seasonal = "(sine * sin(angle_before) + cosine * cos(angle_before))"
    complete_pairs = reading_pairs.filter("previous_bikes IS NOT NULL")
    examples = skew_aware_lookup_join(
        complete_pairs,
        profiles,
        STATION_KEYS,
        measure_key_skew(reading_pairs, STATION_KEYS),
    ).selectExpr(
        "*",
        f"zeroifnull({current_seasonal} - {previous_seasonal}) AS swing",
        f"zeroifnull(level + {previous_seasonal} - previous_bikes) AS pull",
        "free_bikes - previous_bikes AS change",
    )
    weights = _fit_least_squares(examples.filter(is_training), _FEATURES, "change")
    weighted_features = [
        F.expr(feature) * weight for feature, weight in zip(_FEATURES, weights)
    ]
    prediction = sum(weighted_features, F.col("previous_bikes"))

    predictions_df = examples.filter(~is_training).select(
        "reading_id",
        *STATION_KEYS,
        "observed_at",
        "free_bikes",
        "previous_bikes",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_bikes"),
    )
    report_df = predictions_df.selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(predicted_bikes - free_bikes, 2))) AS rmse",
        "sqrt(avg(pow(previous_bikes - free_bikes, 2))) AS last_value_rmse",
    )
    return FitResult(predictions_df, report_df)


def _pair_consecutive_readings(readings: DataFrame) -> DataFrame:
    """Pair each valid reading with the previous one, encoding their times of day as angles."""
    reading_pairs = with_previous_reading(
        readings, ["free_bikes"], F.expr("free_bikes >= 0")
    )
    gap_seconds = seconds_between(
        F.col("previous.observed_at"), F.col("observed_at")
    ).cast("double")
    return reading_pairs.select(
        "reading_id",
        *STATION_KEYS,
        "observed_at",
        "free_bikes",
        F.expr("previous.free_bikes AS previous_bikes"),
        F.expr("unix_date(date(observed_at)) AS day"),
        (day_fraction("observed_at") * 2 * F.pi()).alias("angle"),
        (day_fraction("previous.observed_at") * 2 * F.pi()).alias("angle_before"),
        F.exp(-gap_seconds / DECAY_SECONDS).alias("fade"),
    )


def _fit_daily_profiles(training_df: DataFrame) -> DataFrame:
    """Fit ``level + sine * sin(angle) + cosine * cos(angle)`` per station by ridge regression."""
    penalty = f"{PROFILE_RIDGE_PENALTY}D / count(*)"
    features_df = training_df.selectExpr(
        *STATION_KEYS, "free_bikes AS y", "sin(angle) AS s", "cos(angle) AS c"
    )
    moments = features_df.groupBy(*STATION_KEYS).agg(
        F.expr("avg(y) AS mean_y"),
        F.expr("avg(s) AS mean_s"),
        F.expr("avg(c) AS mean_c"),
        F.expr(f"var_pop(s) + {penalty} AS ss"),
        F.expr(f"var_pop(c) + {penalty} AS cc"),
        F.expr("covar_pop(s, c) AS sc"),
        F.expr("covar_pop(s, y) AS sy"),
        F.expr("covar_pop(c, y) AS cy"),
    )
    return moments.selectExpr(
        *STATION_KEYS,
        "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS sine",
        "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS cosine",
        "mean_y - sine * mean_s - cosine * mean_c AS level",
    )


def _fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> list[float]:
    """Return the least-squares weights without an intercept, or zeros if there are no examples.

    The normal equations need only one aggregation, which runs in generated code. MLlib would make
    two passes and deserialise every reading into an object.
    """
    product_exprs = [
        f"zeroifnull(sum(({a}) * ({b})))" for a in features for b in (*features, label)
    ]
    sums = np.reshape(examples.selectExpr(*product_exprs).first(), (len(features), -1))
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-10)[0].tolist()
