"""Check approximate aggregates, samples and models against error tolerances."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.brute_force import places, reports
from tests.brute_force.common import group_by, drop_nulls, load, mean
from tests.helpers import assert_same_rows, at, collect_rows, stored_rows, write_tables
from velocensus.jobs import models
from velocensus.jobs.reports import approx_state_quantiles, scatter_sample
from velocensus.jobs.stations import approx_station_counts


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def city(city_id, pop, weather, bikes):
    return city_id, "Oak", 1, 0.0, 0.0, bikes, pop, weather


def load_facts_with_features(input_dir):
    return [
        fact
        for fact in load(input_dir).facts
        if (fact.pop or 0) > 0 and fact.weather is not None
    ]


def design_matrix(facts):
    return np.array([[1, math.log(fact.pop), fact.weather] for fact in facts])


def rms(errors):
    return math.sqrt(mean(error**2 for error in errors))


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    state_groups = reports.group_by_state(load(folder).facts, load(folder).states)
    values_by_key = {
        (state, measure): values
        for state, facts in state_groups
        for measure in ("weather", "bikes", "pop")
        if (values := sorted(drop_nulls(getattr(fact, measure) for fact in facts)))
    }
    rows = approx_state_quantiles(spark, folder).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(v) for key, v in values_by_key.items()
    }
    for row in rows:
        values, tolerance = values_by_key[row[:2]], 0.01 * row.n + 1
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_station_counts_are_within_five_percent(spark, tmp_path):
    rng = random.Random(0)
    readings = [
        (f"n{rng.randrange(900)}", str(rng.randrange(50)), day)
        for day in [0, 1, 3] * 20_000
    ]
    rows = [(n, *row[:2], at(1440 * row[2]), at()) for n, row in enumerate(readings)]
    rows += [(-1, "n", None, at(-1), at()), (-2, "n", "s", None, at())]
    counts_df = approx_station_counts(
        spark, write_tables(tmp_path, station_readings=rows)
    )
    for day, row in zip((0, 1, 3), sorted(counts_df.collect()), strict=True):
        daily_keys = {reading[:2] for reading in readings if reading[2] == day}
        cumulative_keys = {reading[:2] for reading in readings if reading[2] <= day}
        assert row[1:] == pytest.approx(
            (len(daily_keys), len(dict(daily_keys)), len(cumulative_keys)), rel=0.05
        )


def test_sample_has_exact_size_and_is_unbiased(spark, folder):
    eligible = [fact for fact in load(folder).facts if None not in fact[5:]]
    samples_by_state = group_by(
        sorted(scatter_sample(spark, folder).collect()), lambda row: row.state
    )
    relative_ranks = []
    for state, facts in reports.group_by_state(eligible, load(folder).states):
        ids, sample_size, rows = (
            [fact.id for fact in facts],
            min(len(facts), 20),
            samples_by_state.pop(state),
        )
        assert [row.draw_no for row in rows] == list(range(1, sample_size + 1))
        assert [row.id for row in rows] == sorted({row.id for row in rows})
        assert {row.weight for row in rows} == {len(facts) / sample_size}
        relative_ranks += [(ids.index(row.id) + 0.5) / len(ids) for row in rows]
    assert not samples_by_state and abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_not_row_order(spark, tmp_path):
    def sample_ids(subdir, city_ids, seed):
        facts = [city(city_id, 1, 1.0, 1) for city_id in city_ids]
        input_dir = write_tables(
            tmp_path / subdir, state_dim=[(1, "AA")], city_facts=facts
        )
        return {row.id for row in scatter_sample(spark, input_dir, seed=seed).collect()}

    ids = range(200)
    assert (
        sample_ids("a", ids, seed=1)
        == sample_ids("b", ids[::-1], seed=1)
        != sample_ids("c", ids, seed=2)
    )


def test_capacity_estimates_match_least_squares(spark, medium_dir, output_dir):
    labelled = [
        fact for fact in load_facts_with_features(medium_dir) if (fact.bikes or 0) > 0
    ]
    train, test = (
        [f for f in labelled if (f.id % 5 == 0) == is_holdout]
        for is_holdout in (False, True)
    )
    weights, *_ = np.linalg.lstsq(
        design_matrix(train), np.log([fact.bikes for fact in train])
    )
    predictions_df = models.capacity_regression(spark, medium_dir, output_dir)
    rows_by_id = {row.id: row for row in predictions_df.collect()}

    usage = {f.id: "score" for f in load_facts_with_features(medium_dir)} | {
        f.id: "train" for f in train
    }
    assert {city_id: row.usage for city_id, row in rows_by_id.items()} == usage | {
        f.id: "test" for f in test
    }
    log_rmse = rms(
        math.log(rows_by_id[fact.id].predicted_bikes / fact.bikes) for fact in test
    )
    assert log_rmse == pytest.approx(
        rms(design_matrix(test) @ weights - np.log([f.bikes for f in test]))
    )
    (metrics,) = stored_rows(output_dir, "models/capacity_regression")
    assert metrics == {"test_rows": len(test), "log_rmse": pytest.approx(log_rmse)}


def test_propensities_match_maximum_likelihood(spark, medium_dir, output_dir):
    facts = load_facts_with_features(medium_dir)
    x = design_matrix(facts)
    labels = np.array([fact.bikes is not None for fact in facts])
    train_mask = np.array([fact.id % 5 != 0 for fact in facts])
    weights = np.zeros(3)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (train_mask * probabilities * (1 - probabilities)) @ x
        weights += np.linalg.solve(
            hessian, x.T @ (train_mask * (labels - probabilities))
        )
    rows = sorted(models.bike_share_propensity(spark, medium_dir, output_dir).collect())
    assert [row.probability for row in rows] == pytest.approx(probabilities, abs=1e-3)
    (metrics,) = stored_rows(output_dir, "models/bike_share_propensity")
    log_loss = -np.log(np.where(labels, probabilities, 1 - probabilities))[
        ~train_mask
    ].mean()
    assert metrics["log_loss"] == pytest.approx(log_loss, rel=1e-3)


@pytest.mark.parametrize(
    "facts",
    [
        [city(1, 10, 5.0, 3), city(5, 10**18, -1e6, None)],
        [city(1, 10, 5.0, 3), city(2, 10, 5.0, 9), city(3, 10, 5.0, None)],
        [
            city(1, 10, 5.0, 3),
            city(2, 11, 6, 900),
            city(3, 9, 4, None),
            city(5, 10**18, 1e6, 1),
        ],
    ],
    ids=["one row", "constant features", "separable"],
)
def test_predictions_are_finite_on_degenerate_data(spark, tmp_path, facts):
    input_dir = write_tables(tmp_path, city_facts=facts)
    for row in models.capacity_regression(spark, input_dir).collect():
        assert 0 < row.predicted_bikes < math.inf
    for row in models.bike_share_propensity(spark, input_dir).collect():
        assert 0 <= row.probability <= 1


@pytest.mark.parametrize(
    "job", [models.capacity_regression, models.bike_share_propensity]
)
def test_prediction_is_null_without_training_rows(spark, tmp_path, job):
    input_dir = write_tables(tmp_path, city_facts=[city(5, 10, 5.0, 3)])
    assert [row[-1] for row in job(spark, input_dir).collect()] == [None]


@pytest.mark.parametrize("slope", [None, 0, 1])
def test_segments_converge_with_inertia_no_worse_than_population_bands(
    spark, medium_dir, tmp_path, slope
):
    input_dir, output_dir = medium_dir, str(tmp_path / "output")
    if slope is not None:
        populations = [int(1000 * 1.01**n) for n in range(500)]
        evenly_spaced_facts = [
            city(n, pop, 5.0 + slope * n, 7 + slope * pop)
            for n, pop in enumerate(populations)
        ]
        input_dir = write_tables(tmp_path / "input", city_facts=evenly_spaced_facts)
    facts = sorted(
        (f for f in load_facts_with_features(input_dir) if (f.bikes or 0) > 0),
        key=lambda f: f.pop,
    )
    features = np.array(
        [[math.log(f.pop), f.weather, math.log(f.bikes)] for f in facts]
    )
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-3
    )
    segment_by_id = dict(models.city_segments(spark, input_dir, output_dir).collect())
    labels = np.array([segment_by_id.pop(fact.id) - 1 for fact in facts])

    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(features, 5)
    )
    assert (
        not segment_by_id
        and (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    assert squared_distances[
        np.arange(len(labels)), labels
    ].sum() <= baseline_inertia * (1 + 1e-12)
    report = stored_rows(output_dir, "models/city_segments")
    assert {row["segment"]: row["cities"] for row in report} == dict(
        enumerate(np.bincount(labels), 1)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_no_empty_segments_when_most_cities_have_identical_features(
    spark, tmp_path, distinct
):
    facts = [city(n, 100 + (n if n < distinct else 0) ** 9, 5.0, 7) for n in range(500)]
    segments_df = models.city_segments(spark, write_tables(tmp_path, city_facts=facts))
    assert {row.segment for row in segments_df.collect()} == set(
        range(1, min(distinct, 5) + 1)
    )


def test_forecast_covers_last_day(spark, folder):
    valid_readings = [
        r
        for r in places.deduplicated_readings(load(folder))
        if r.free_bikes not in (None, -1)
    ]
    expected = [
        (*current[:4], current.free_bikes, previous.free_bikes)
        for readings in places.group_by_station(valid_readings).values()
        for previous, current in zip(readings, readings[1:])
        if current.observed_at.date() == valid_readings[-1].observed_at.date()
    ]
    rows = collect_rows(models.availability_forecast(spark, folder))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_forecast_beats_last_value_baseline_without_leakage(
    spark, medium_dir, tmp_path, output_dir
):
    rows = models.availability_forecast(spark, medium_dir, output_dir).collect()
    (metrics,) = stored_rows(output_dir, "models/availability_forecast")
    assert metrics["rmse"] == pytest.approx(
        rms(r.predicted_bikes - r.free_bikes for r in rows)
    )
    assert metrics["rmse"] < metrics["last_value_rmse"]

    cutoff = at(720)
    perturbed_readings = [
        (
            r._replace(free_bikes=3 * r.free_bikes)
            if r.free_bikes and (r[3] or at()) >= cutoff
            else r
        )
        for r in load(medium_dir).readings
    ]
    rerun_df = models.availability_forecast(
        spark, write_tables(tmp_path, station_readings=perturbed_readings)
    )
    rerun_predictions = {
        row.reading_id: row.predicted_bikes for row in rerun_df.collect()
    }
    for station_rows in places.group_by_station(
        sorted(rows, key=lambda row: row.observed_at)
    ).values():
        through_first_perturbed = station_rows[
            : sum(row.observed_at < cutoff for row in station_rows) + 1
        ]
        for row in through_first_perturbed:
            assert rerun_predictions[row.reading_id] == pytest.approx(
                row.predicted_bikes
            )
