"""Record linkage for subjects that were reported with the same sample id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.fields import is_missing
from cytotally.functions.sql import aggregate, varies
from cytotally.operators.skew import fits_broadcast, join_aggregate, skew_aware_join
from cytotally.sources.scratch import as_table, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
    count never grows, and a path converges in a number of steps logarithmic in its length.
    """
    edges = as_table(edges.distinct())
    while not _is_star_forest(edges):
        can_broadcast = fits_broadcast(edges)
        large_star = _with_min_neighbour(edges, "low", can_broadcast).selectExpr(
            "high", "least(low, lowest) AS low"
        )
        small_star = _with_min_neighbour(
            checkpoint(large_star), "high", can_broadcast
        ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        edges = as_table(small_star.distinct())
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _with_min_neighbour(
    edges: DataFrame, node_col: str, can_broadcast: bool
) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of each edge's ``node_col`` node."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", node_col
    )
    if can_broadcast:
        return edges.join(F.broadcast(min_neighbours), node_col, "left")
    return skew_aware_join(
        edges, min_neighbours, [node_col], spread_by="struct(high, low)", how="left"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has a single edge, to its root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = aggregate(
        endpoints, ["node"], unsettled="bool_or(is_high) AND count(*) > 1"
    )
    return nodes.where("unsettled").isEmpty()


def group_linked_subjects(sheet: DataFrame) -> DataFrame:
    """Group subjects that share sample ids, directly or transitively.

    Each subject of a shared sample is linked only to that sample's smallest subject id, which
    avoids a quadratic number of edges when many subjects use the same sample id.
    """
    with_ids = sheet.where(
        f"NOT {is_missing('subject')} AND NOT {is_missing('sample')}"
    )
    shared_samples = aggregate(with_ids, ["sample"], is_shared=varies("subject")).where(
        "is_shared"
    )
    rows = join_aggregate(
        with_ids, shared_samples, ["sample"], spread_by="row_id", how="left_semi"
    )
    sample_subjects = as_table(rows.select("sample", "subject").distinct())
    min_subjects = aggregate(sample_subjects, ["sample"], low="min(subject)")
    edges = skew_aware_join(
        sample_subjects, min_subjects, ["sample"], spread_by="subject"
    ).where("subject > low")
    members = connected_components(edges.selectExpr("subject AS high", "low"))
    shared_counts = aggregate(
        min_subjects.withColumnRenamed("low", "node"), ["node"], n_owned="count(*)"
    )
    groups = aggregate(
        members.join(shared_counts, "node", "left"),
        ["root"],
        group_size="count(*)",
        n_shared_samples="sum(n_owned)",
    )
    return skew_aware_join(members, groups, ["root"], spread_by="node").selectExpr(
        "node AS subject", "root AS group_id", "group_size", "n_shared_samples"
    )
