"""Pointer chain resolution by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.operators.keyed import lookup_join
from velocensus.storage.scratch import materialize_with_metrics


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``source`` to ``target`` pointers, one per source, to their terminal targets.

    Returns ``source``, ``target``, ``steps`` and ``ends``. If ``ends`` is false, the chain leads
    into a cycle, and ``target`` and ``steps`` are undefined.

    Each iteration doubles the distance covered, so a chain of length n takes log n iterations.
    Every unresolved acyclic chain resolves at least one node per iteration, so an iteration that
    makes no progress leaves only chains with cycles.
    """
    sources = pointers.selectExpr("source AS target", "true AS _goes_on")
    paths = lookup_join(pointers, sources, ["target"]).selectExpr(
        "source", "target", "1L AS steps", "_goes_on IS NULL AS ends"
    )
    prev_resolved_count = 0
    while True:
        paths, metrics = materialize_with_metrics(
            paths, ended=F.count_if("ends"), all=F.count("*")
        )
        if metrics["ended"] in (prev_resolved_count, metrics["all"]):
            return paths
        prev_resolved_count = metrics["ended"]
        paths = _jump_pointers(paths)


def _jump_pointers(paths: DataFrame) -> DataFrame:
    next_hops = paths.selectExpr(
        "source AS target", "struct(target, steps, ends) AS _onward"
    )
    extended_paths = lookup_join(
        paths.filter("NOT ends"), next_hops, ["target"], "inner"
    ).selectExpr(
        "source", "_onward.target", "steps + _onward.steps AS steps", "_onward.ends"
    )
    return paths.filter("ends").unionByName(extended_paths)
