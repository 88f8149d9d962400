"""Test the spatial operators against all-pairs searches, on points dense enough to split cells."""

import random
from collections import namedtuple

import pytest

from tests.brute_force.common import group_by, mean
from tests.brute_force.places import distance, cluster_by_distance, within_radius
from tests.helpers import assert_same_rows, collect_rows
from velocensus.operators.areas import label_connected_areas
from velocensus.operators.proximity import (
    CELL_LIMIT,
    mean_within_radius,
    find_nearest_site,
)

Point = namedtuple("Point", "lat lon")
POINT_SCHEMA = "lat double, lon double"


def random_points_near(rng, lat, lon, degrees, size):
    def jitter(value):
        return value + rng.uniform(-degrees, degrees)

    return [
        Point(min(jitter(lat), 89.9999), (jitter(lon) + 180) % 360 - 180)
        for _ in range(size)
    ]


@pytest.fixture(scope="module")
def sites():
    rng = random.Random(1)
    dense_sites = random_points_near(
        rng, 40, -100, 0.05, 4 * CELL_LIMIT
    ) + random_points_near(rng, 40, -100, 1e-4, 2 * CELL_LIMIT)
    return (
        dense_sites
        + random_points_near(rng, 0, 180, 0.2, 40)
        + random_points_near(rng, 89.9, 0, 0.2, 40)
    )


@pytest.fixture(scope="module")
def probes():
    rng = random.Random(2)
    cluster_probes = random_points_near(rng, 40, -100, 0.2, 200) + random_points_near(
        rng, 40, -100, 1e-4, 30
    )
    boundary_probes = random_points_near(rng, 0, -180, 0.3, 40) + random_points_near(
        rng, 89.9, 170, 0.1, 40
    )
    return cluster_probes + boundary_probes + [Point(99.0, 0.0)]


def test_find_nearest_site_matches_brute_force(spark, probes, sites):
    indexed_sites = [(*site, index) for index, site in enumerate(sites + sites)]
    result_df = find_nearest_site(
        spark.createDataFrame(probes + probes, POINT_SCHEMA),
        spark.createDataFrame(indexed_sites, f"{POINT_SCHEMA}, choice int"),
        radius_km=10,
    )
    expected = [
        (
            *probe,
            *min((distance(probe, site), sites.index(site)) for site in nearby_sites),
        )
        for probe in probes
        if (nearby_sites := within_radius(probe, sites, 10))
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_mean_within_radius_matches_brute_force(spark, probes, sites):
    values = {site: float(index) for index, site in enumerate(sites)}
    weighted_sites = [(*site, 2 * value, 2) for site, value in values.items()]
    result_df = mean_within_radius(
        spark.createDataFrame(probes, POINT_SCHEMA),
        spark.createDataFrame(
            weighted_sites, f"{POINT_SCHEMA}, total double, weight long"
        ),
        radius_km=10,
    )
    expected = [
        (*probe, mean(map(values.get, within_radius(probe, sites, 10))))
        for probe in probes
    ]
    assert_same_rows(collect_rows(result_df), expected)


def collect_areas(spark, points):
    labelled = label_connected_areas(
        spark.createDataFrame(points, POINT_SCHEMA), link_km=0.5
    ).collect()
    areas = group_by(labelled, lambda row: row.area).values()
    return sorted(sorted((row.lat, row.lon) for row in area) for area in areas)


def test_connected_areas_for_dense_clusters_near_link_threshold(spark):
    rng = random.Random(3)
    points = random_points_near(rng, 40, -100, 0.05, 250) + random_points_near(
        rng, 0, 180, 0.01, 30
    )
    for lat in (10, 10.0046, 10.00935):
        points += random_points_near(rng, lat, 10, 1e-4, 2 * CELL_LIMIT)
    assert collect_areas(spark, points) == sorted(
        map(sorted, cluster_by_distance(points, 0.5))
    )


def test_connected_area_can_span_tiles_of_every_size(spark):
    line = [Point(-8 + 0.004 * step, 3.0) for step in range(4000)]
    assert collect_areas(spark, line[:3000] + line[3001:]) == [line[:3000], line[3001:]]
