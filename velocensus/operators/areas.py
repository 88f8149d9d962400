"""Spatial clustering of nearby points into areas, using connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.geo import chord_km
from velocensus.operators.grid import INDEX_BITS, point_to_cube_id, tile_mask
from velocensus.operators.keyed import lookup_join
from velocensus.operators.proximity import pack_valid_points, find_adjacent_groups
from velocensus.schemas import POINT_COLUMNS
from velocensus.session import register_module_by_value
from velocensus.storage.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

# Tiles are 2 ** bits cubes wide.
TILE_BITS = (8, 12, 16, INDEX_BITS)


def label_connected_areas(points: DataFrame, link_km: float) -> DataFrame:
    """Label each distinct valid ``lat``, ``lon`` pair with its connected component, ``area``.

    Points are bucketed into cubes small enough that any two in a cube are within ``link_km``, and
    the cubes become the graph's nodes. Components are computed and contracted within each tile,
    and only links that cross a tile boundary carry over to larger tiles. Each task's input is
    therefore bounded by geometry, regardless of the point count or component diameter.
    """
    side_km = 0.999 * chord_km(link_km) / math.sqrt(3)
    distinct_points = pack_valid_points(
        points.select(*POINT_COLUMNS).distinct(), "point"
    )
    cubes = materialize(
        distinct_points.select(
            "point.lat", "point.lon", point_to_cube_id("point", side_km).alias("group")
        )
    )
    links = find_adjacent_groups(cubes, link_km)
    merged = None

    for mask in map(tile_mask, TILE_BITS):
        in_same_tile = F.expr(f"(one & {mask}) = (other & {mask})")
        links, metrics = materialize_with_metrics(
            links, crossing=F.count_if(~in_same_tile)
        )
        tiles = (
            links.filter(in_same_tile)
            .withColumn("tile", F.expr(f"one & {mask}"))
            .groupBy("tile")
        )
        roots = materialize(
            tiles.applyInArrow(lowest_connected, "node BIGINT, root BIGINT")
        )
        relabelled = roots.filter("node != root")
        merged = (
            relabelled if merged is None else relabelled.union(_follow(merged, roots))
        )
        if not metrics["crossing"]:
            break
        links = _replace_with_roots(
            _replace_with_roots(links.filter(~in_same_tile), "one", roots),
            "other",
            roots,
        ).distinct()
    return _replace_with_roots(cubes.withColumnRenamed("group", "area"), "area", merged)


def lowest_connected(links: pa.Table) -> pa.Table:
    """Map each ``node`` in a tile's links to ``root``, the smallest node id in its component."""
    endpoints = np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(indices, 2)
    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return pa.table({"node": nodes, "root": nodes[root]})


def _follow(merged: DataFrame, roots: DataFrame) -> DataFrame:
    """Remap nodes merged at earlier levels to their roots at the current level."""
    remapped = _replace_with_roots(merged.toDF("cube", "area"), "area", roots)
    return remapped.selectExpr("cube AS node", "area AS root")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
