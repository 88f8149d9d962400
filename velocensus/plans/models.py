"""Models of bike share in cities, trained with MLlib."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.operators.numbering import with_position
from velocensus.storage.scratch import materialize_with_metrics

_HAS_FEATURES = "pop > 0 AND weather IS NOT NULL"
_TRAIN_TEST_SPLIT_EXPR = "if(id % 5 = 0, 'test', 'train')"
_CITY_FEATURES = ["ln(pop)", "weather"]
_SEGMENT_FEATURES = {
    "log_pop": "ln(pop)",
    "weather": "weather",
    "log_bikes": "ln(bikes)",
}

# Clamping exponents to this magnitude keeps exp() a positive, finite double.
_EXPONENT_LIMIT = 700.0
_MAX_ITERATIONS = 50


class FitResult(NamedTuple):
    """Per-row predictions and a small report of summary statistics or evaluation metrics."""

    rows: DataFrame
    report: DataFrame


def _fit_linear(
    estimator: LinearRegression | LogisticRegression, cities: DataFrame, label: str
) -> Column | None:
    """Fit on the training set and return the linear predictor, or None if the set is empty.

    Unlike ``transform``, a plain column expression stays within whole-stage code generation.
    """
    train = cities.filter("usage = 'train'")
    if train.isEmpty():
        return None
    feature_columns = [F.expr(feature) for feature in _CITY_FEATURES]
    feature_vector = array_to_vector(F.array(*feature_columns)).alias("features")
    model = estimator.fit(
        train.select(feature_vector, F.expr(f"double({label}) AS label"))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (x * weight for x, weight in zip(feature_columns, weights)),
        F.lit(model.intercept),
    )


def estimate_capacity(facts: DataFrame) -> FitResult:
    """Predict city capacity by regressing log capacity on log population and temperature."""
    split = F.expr(f"if(bikes > 0, {_TRAIN_TEST_SPLIT_EXPR}, 'score')")
    cities = facts.filter(_HAS_FEATURES).withColumn("usage", split)
    log_bikes = _fit_linear(LinearRegression(solver="normal"), cities, "ln(bikes)")
    predicted_bikes = (
        F.lit(None).cast("double") if log_bikes is None else _bounded_exp(log_bikes)
    )

    predictions = cities.select(
        "id", "usage", "bikes", predicted_bikes.alias("predicted_bikes")
    )
    report = predictions.filter("usage = 'test'").selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(ln(predicted_bikes) - ln(bikes), 2))) AS log_rmse",
    )
    return FitResult(predictions, report)


def estimate_propensity(facts: DataFrame) -> FitResult:
    """Predict bike-share probability by logistic regression on log population and temperature."""
    cities = facts.filter(_HAS_FEATURES).selectExpr(
        "*", f"{_TRAIN_TEST_SPLIT_EXPR} AS usage", "bikes IS NOT NULL AS served"
    )
    log_odds = _fit_linear(LogisticRegression(family="binomial"), cities, "served")
    probability = (
        F.lit(None).cast("double")
        if log_odds is None
        else 1 / (1 + _bounded_exp(-log_odds))
    )

    predictions = cities.select(
        "id", "usage", "served", probability.alias("probability")
    )
    report = predictions.filter("usage = 'test'").selectExpr(
        "count(*) AS test_rows",
        "-avg(ln(if(served, probability, 1 - probability) + 1e-15)) AS log_loss",
    )
    return FitResult(predictions, report)


def segment_cities(facts: DataFrame, num_segments: int, seed: int) -> FitResult:
    """Cluster cities with bike share using k-means on standardised features.

    Segments are numbered from 1 in order of centroid population. The report contains each
    segment's size and its centroid in the original units.
    """
    city_features = facts.filter(f"{_HAS_FEATURES} AND bikes > 0").selectExpr(
        "id", "pop", *(f"{expr} AS {name}" for name, expr in _SEGMENT_FEATURES.items())
    )
    scaling_stats = {
        name: F.expr(
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        )
        for name in _SEGMENT_FEATURES
    }
    cities, metrics = materialize_with_metrics(
        city_features, cities=F.count("*"), **scaling_stats
    )

    if metrics["cities"]:
        scaled_features = [
            _standardise(name, *metrics[name]) for name in _SEGMENT_FEATURES
        ]
        cities = cities.withColumn("features", F.array(*scaled_features))
        segment = _nearest_centroid(
            sorted(_fit_centroids(cities, metrics["cities"], num_segments, seed))
        )["segment"]
    else:
        segment = F.lit(None).cast("int")

    assignments = cities.withColumn("segment", segment)
    report = assignments.groupBy("segment").agg(
        F.expr("count(*) AS cities"),
        F.expr("exp(avg(log_pop)) AS centre_pop"),
        F.expr("avg(weather) AS centre_weather"),
        F.expr("exp(avg(log_bikes)) AS centre_bikes"),
    )
    return FitResult(assignments.select("id", "segment"), report)


def _fit_centroids(
    cities: DataFrame, city_count: int, k: int, seed: int
) -> list[list[float]]:
    """Fit centroids with no empty clusters and a cost no higher than a population-quantile baseline.

    If k-means does not clearly beat the baseline, it is also run from the baseline centroids.
    When most rows are duplicates, k-means can return fewer than ``k`` clusters. The point farthest
    from its nearest centroid is then added until there are ``k`` or no distinct point remains.
    """
    vectors = cities.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01).fit(vectors)
    cluster_sizes = model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), cluster_sizes)
        if size
    ]
    baseline = _compute_cost_and_centroids(
        with_position(cities, ["pop", "id"]), F.expr(f"pos * {k} DIV {city_count}")
    )
    if model.summary.trainingCost > 0.9 * baseline[0]:
        _, centroids = min(
            _run_lloyd_iterations(cities, initial)
            for initial in (centroids, baseline[1])
        )
    while len(centroids) < k:
        distance = _nearest_centroid(centroids)["distance"].alias("distance")
        farthest = cities.agg(F.max(F.struct(distance, "features"))).first()[0]
        if farthest["distance"] < 1e-20:
            break
        centroids.append(farthest["features"])
    return centroids


def _compute_cost_and_centroids(
    cities: DataFrame, cluster_id: Column
) -> tuple[float, list[list[float]]]:
    """Return the within-cluster sum of squares and the cluster centroids."""
    feature_indices = range(len(_SEGMENT_FEATURES))
    cluster_stats = cities.groupBy(cluster_id.alias("group")).agg(
        F.expr(
            f"count(*) * ({' + '.join(f'var_pop(features[{i}])' for i in feature_indices)})"
        ),
        F.expr(f"array({', '.join(f'avg(features[{i}])' for i in feature_indices)})"),
    )
    rows = sorted(cluster_stats.collect())
    return sum(row[1] for row in rows), [row[2] for row in rows]


def _run_lloyd_iterations(
    cities: DataFrame, centroids: list[list[float]]
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm from given initial centroids, which MLlib's k-means does not accept."""
    cost = float("inf")
    for _ in range(_MAX_ITERATIONS):
        previous_cost = cost
        cost, centroids = _compute_cost_and_centroids(
            cities, _nearest_centroid(centroids)["segment"]
        )
        if cost >= previous_cost * (1 - 1e-4):
            break
    return cost, centroids


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    candidates = []
    for segment_id, centroid in enumerate(centroids, start=1):
        squared_diffs = [
            f"pow(features[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
        ]
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {segment_id} AS segment)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)


def _bounded_exp(exponent: Column) -> Column:
    return F.exp(
        F.greatest(F.least(exponent, F.lit(_EXPONENT_LIMIT)), F.lit(-_EXPONENT_LIMIT))
    )
