"""Connected components of a graph given as an edge table.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the path length, and the
number of edges never grows.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import scratch_space, stage


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum node connected to ``node_col``, or the node itself if it is isolated.

    ``edges`` has two columns, one for each endpoint.
    """
    roots = Lookup(_converge_to_stars(edges), "high")
    labelled = roots.attach(nodes, node_col, name="component")
    return labelled.withColumn("component", F.coalesce("component.low", node_col))


def build_star_edges(
    members: DataFrame, bucket_cols: list[str], node_col: str
) -> DataFrame:
    """Build an edge from each node to its bucket's minimum node, connecting the bucket without all pairs."""
    bounds = members.groupBy(*bucket_cols).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    hubs = Lookup(bounds.filter("hub < last").drop("last"), *bucket_cols)
    return hubs.attach(members, *bucket_cols, name="shared", how="inner").select(
        node_col, "shared.hub"
    )


def _converge_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``edges`` until each links a node (``high``) to the minimum node of its component (``low``)."""
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    with scratch_space() as scratch:
        edges = stage(edges.filter("high <> low").distinct())
        while unchanged_steps < 2:
            edges, has_changed = _checkpoint_edges(next(steps)(edges))
            unchanged_steps = 0 if has_changed else unchanged_steps + 1
            scratch.keep_only(edges)
        return scratch.hand_on(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    rewired = _find_min_neighbours(edges).attach(edges, "low", name="next")
    return rewired.select(
        "high",
        F.coalesce("next.low", "low").alias("low"),
        F.isnotnull("next").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    has_changed = F.col("low") != F.col("next.low")
    return (
        _find_min_neighbours(edges)
        .attach(edges, "high", name="next")
        .select(
            F.when(has_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("next.low").alias("low"),
            has_changed.alias("moved"),
        )
    )


def _find_min_neighbours(edges: DataFrame) -> Lookup:
    return Lookup.smallest(edges, "high", payload=["low"])


def _checkpoint_edges(rewired: DataFrame) -> tuple[DataFrame, bool]:
    """Deduplicate and stage the edges, then return them with a flag for whether any changed."""
    edges = stage(rewired.groupBy("high", "low").agg(F.max("moved").alias("moved")))
    return edges.drop("moved"), not edges.filter("moved").isEmpty()
