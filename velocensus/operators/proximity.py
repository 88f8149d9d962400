"""Exact radius searches by great-circle distance.

*Probes* are the query points and *sites* are the points being searched. Both are deduplicated
first, and each probe is joined to the eight grid cells its radius can overlap. It is compared
directly with a cell's sites only if there are at most ``CELL_LIMIT`` of them. Overfull cells are
split recursively, and the probe is tested against the bounding boxes of the subcells. Most subcells
are then resolved or pruned as a whole, so a dense area costs extra passes instead of an all-pairs
comparison, and no site is missed.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocensus.functions.geo import (
    cartesian_km,
    chord_km,
    great_circle_km,
    is_valid_point,
)
from velocensus.operators.costly import repartition_by_row_count
from velocensus.operators.grid import AXES, corner_offsets, point_to_cube_id
from velocensus.operators.keyed import lookup_join
from velocensus.schemas import POINT_COLUMNS
from velocensus.storage.scratch import materialize, materialize_with_metrics

CELL_LIMIT = 128

# Rounding tolerance for bounding box tests; the final filter uses the great-circle distance.
_TOLERANCE_KM = 1e-9
_PARTS_PER_AXIS = 4

# Maps (probe, subcell) rows to (results for fully resolved subcells, rows still to search).
Triage = Callable[[DataFrame], tuple[DataFrame | None, DataFrame]]


def find_nearest_site(
    probes: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest site within the radius of each distinct probe point.

    Sites have ``lat``, ``lon`` and a ``choice`` struct; ties go to the lowest ``choice``. Returns
    ``lat``, ``lon``, ``distance_km`` and ``choice``, omitting points with no site in range.
    """

    def prune_distant_subcells(candidates: DataFrame) -> tuple[None, DataFrame]:
        sample_distance = _vector_norm("probe.{0} - sample.{0}")
        upper_bound = F.min(sample_distance).over(
            Window.partitionBy("probe.lat", "probe.lon")
        )
        return None, candidates.withColumn("found", upper_bound).filter(
            f"near <= found + {_TOLERANCE_KM}D"
        )

    distinct_sites = sites.groupBy(*POINT_COLUMNS).agg(F.min("choice").alias("choice"))
    # Hint a merge join: Spark's size estimate ignores the eightfold explode, so it would broadcast.
    pairs, _ = _search_within_radius(
        pack_valid_points(probes.select(*POINT_COLUMNS).distinct(), "probe").hint(
            "merge"
        ),
        materialize(pack_valid_points(distinct_sites, "site")),
        radius_km,
        prune_distant_subcells,
    )
    nearest_df = pairs.groupBy("probe.lat", "probe.lon").agg(
        F.expr("min(struct(distance_km, site.choice)) AS best")
    )
    return nearest_df.select(*POINT_COLUMNS, "best.*")


def mean_within_radius(
    probes: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the ``mean`` of the sites within the radius of each probe, or null if there are none.

    Both inputs have one row per ``lat`` and ``lon``, and other probe columns are preserved. Each
    site is pre-aggregated: ``weight`` is the count of its values and ``total`` is their sum.
    """
    probe_cols = [f"probe.{name}" for name in probes.columns]

    def resolve_covered_subcells(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        max_distance = _vector_norm(
            "greatest(probe.{0} - low_{0}, high_{0} - probe.{0})"
        )
        is_covered = max_distance <= chord_km(radius_km) - _TOLERANCE_KM
        return candidates.filter(is_covered).select(
            *probe_cols, "total", "weight"
        ), candidates.filter(~is_covered)

    pairs, covered_subcells = _search_within_radius(
        pack_valid_points(probes, "probe"),
        pack_valid_points(sites, "site"),
        radius_km,
        resolve_covered_subcells,
        summary=["sum(site.total) AS total", "sum(site.weight) AS weight"],
    )
    partial_sums = _union_all(
        [pairs.select(*probe_cols, "site.total", "site.weight"), *covered_subcells]
    )
    per_probe = partial_sums.unionByName(probes, allowMissingColumns=True).groupBy(
        *probes.columns
    )
    return per_probe.agg(F.expr("sum(total) / sum(weight) AS mean"))


def find_adjacent_groups(points: DataFrame, radius_km: float) -> DataFrame:
    """Find ``group`` pairs (``one < other``) that have points within the radius of each other.

    Groups must be spatially compact, so that only a few of them share any neighbourhood.
    """

    def link_groups_by_sample(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        group_pairs = candidates.selectExpr(
            "*", "probe.group AS one", "sample.group AS other"
        )
        group_pairs = group_pairs.filter("one < other")
        in_range_df = group_pairs.filter(
            great_circle_km("probe", "sample") <= radius_km
        )
        edges = materialize(in_range_df.select("one", "other").distinct())
        return edges, lookup_join(group_pairs, edges, ["one", "other"], "left_anti")

    pairs, sample_edges = _search_within_radius(
        pack_valid_points(points, "probe"),
        pack_valid_points(points, "site"),
        radius_km,
        link_groups_by_sample,
        split_by=["site.group"],
    )
    edges = pairs.selectExpr("probe.group AS one", "site.group AS other").filter(
        "one < other"
    )
    return _union_all([edges, *sample_edges]).distinct()


def pack_valid_points(rows: DataFrame, struct_col: str) -> DataFrame:
    """Filter to valid points, add Cartesian coordinates and pack each row into a struct."""
    return (
        rows.filter(is_valid_point())
        .withColumns(cartesian_km())
        .selectExpr(f"struct(*) AS {struct_col}")
    )


def _search_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius_km: float,
    triage: Triage,
    summary: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the in-range (probe, site) pairs not resolved by ``triage``, and its own results.

    ``triage`` receives each subcell of an overfull cell with its bounding box, its minimum distance
    from the probe as ``near``, one of its sites as ``sample``, and the ``summary`` aggregates.
    """
    max_chord_km = chord_km(radius_km) + _TOLERANCE_KM
    sites = sites.withColumn("cell", point_to_cube_id("site", 2 * max_chord_km))
    probe_cells = (
        probes.withColumn(
            "corner", point_to_cube_id("probe", 2 * max_chord_km, shift=-0.5)
        )
        .withColumn("step", F.explode(corner_offsets()))
        .selectExpr("probe", "corner + step AS cell")
    )
    min_distance = _vector_norm(
        "greatest(low_{0} - probe.{0}, probe.{0} - high_{0}, 0D)"
    )
    subcell_aggs = [
        *_bounding_box_aggregates(),
        *map(F.expr, ["min(site) AS sample", *summary]),
    ]
    pair_dfs, resolved_dfs = [], []

    while not (overfull_cells := _find_overfull_cells(sites)).isEmpty():
        sites = materialize(_split_overfull_cells(sites, overfull_cells, split_by))
        unsplit_sites = sites.filter("part IS NULL").drop("part")
        pair_dfs.append(lookup_join(probe_cells, unsplit_sites, ["cell"], "inner"))

        sites = sites.filter("part IS NOT NULL")
        subcells = sites.groupBy("cell", "part").agg(*subcell_aggs)
        candidates = lookup_join(probe_cells, subcells, ["cell"], "inner").withColumn(
            "near", min_distance
        )
        resolved_df, unresolved_df = triage(
            candidates.filter(F.col("near") <= max_chord_km)
        )
        if resolved_df is not None:
            resolved_dfs.append(resolved_df)
        probe_cells = unresolved_df.selectExpr("probe", "part AS cell")
        probe_cells, metrics = materialize_with_metrics(probe_cells, count=F.count("*"))
        sites = sites.selectExpr("site", "part AS cell")
        sites = materialize(
            lookup_join(
                sites, probe_cells.select("cell").distinct(), ["cell"], "left_semi"
            )
        )
        probe_cells = repartition_by_row_count(
            probe_cells, metrics["count"], "probe.lat", "probe.lon"
        )

    pair_dfs.append(lookup_join(probe_cells, sites, ["cell"], "inner"))
    pairs = _union_all(pair_dfs).filter(
        _vector_norm("probe.{0} - site.{0}") <= max_chord_km
    )
    pairs = pairs.withColumn("distance_km", great_circle_km("probe", "site"))
    return pairs.filter(F.col("distance_km") <= radius_km), resolved_dfs


def _find_overfull_cells(sites: DataFrame) -> DataFrame:
    """Return the bounding boxes of cells that exceed ``CELL_LIMIT`` and can still be split."""
    extent = F.expr(
        f"greatest({', '.join(f'high_{axis} - low_{axis}' for axis in AXES)})"
    )
    cells = sites.groupBy("cell").agg(
        F.expr("count(*) AS size"), *_bounding_box_aggregates()
    )
    return cells.withColumn("extent", extent).filter(
        f"size > {CELL_LIMIT} AND extent > 0"
    )


def _split_overfull_cells(
    sites: DataFrame, overfull_cells: DataFrame, split_by: Sequence[str]
) -> DataFrame:
    """Assign a subcell id, ``part``, to each site in an overfull cell.

    Subdividing the sites' bounding box instead of the cell splits even a tight cluster in one pass.
    """
    indexes = [
        f"floor((site.{axis} - low_{axis}) / extent * {_PARTS_PER_AXIS})"
        for axis in AXES
    ]
    subcell_id = f"xxhash64({', '.join(['cell', *indexes, *split_by])})"
    return lookup_join(sites, overfull_cells, ["cell"]).selectExpr(
        "site", "cell", f"if(extent IS NULL, NULL, {subcell_id}) AS part"
    )


def _bounding_box_aggregates() -> list[Column]:
    lower_bounds = [F.expr(f"min(site.{axis}) AS low_{axis}") for axis in AXES]
    return lower_bounds + [F.expr(f"max(site.{axis}) AS high_{axis}") for axis in AXES]


def _vector_norm(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on axis ``{0}``."""
    squares = [
        f"({component_template}) * ({component_template})".format(axis) for axis in AXES
    ]
    return F.expr(f"sqrt({' + '.join(squares)})")


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
