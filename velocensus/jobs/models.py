"""Jobs that train a model, write its report under ``models/`` and return per-row predictions."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs.steps import open_folders
from velocensus.plans import forecast, models
from velocensus.storage.warehouse import Warehouse


def capacity_regression(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each city's capacity from its population and temperature; report the test error.

    Cities with a known capacity form the ``train`` split, except for every fifth id, which is held
    out as the ``test`` split. The remaining cities form the ``score`` split, for prediction only.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    return _publish_model_report(
        warehouse, "capacity_regression", models.estimate_capacity(inputs.facts())
    )


def bike_share_propensity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each city's probability of having bike share; report the test log loss.

    A high probability for a city with no capacity suggests an unmatched label or unserved market.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    return _publish_model_report(
        warehouse, "bike_share_propensity", models.estimate_propensity(inputs.facts())
    )


def city_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the cities with bike share into segments; report each segment's size and centroid.

    The features are population, temperature and capacity.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    fit_result = models.segment_cities(inputs.facts(), num_segments, seed)
    return _publish_model_report(warehouse, "city_segments", fit_result)


def availability_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each station's available bikes on the last logged day; report the error.

    To avoid data leakage, the model is trained only on earlier days, and each prediction uses only
    counts up to the station's previous reading.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    fit_result = forecast.forecast_availability(inputs.readings())
    return _publish_model_report(warehouse, "availability_forecast", fit_result)


def _publish_model_report(
    warehouse: Warehouse, name: str, fit_result: models.FitResult
) -> DataFrame:
    warehouse.publish(f"models/{name}", fit_result.report)
    return fit_result.rows
