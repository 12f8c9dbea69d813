"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from orderloom.functions.sql_text import aggregate
from orderloom.operators.joins import lookup_join
from orderloom.session import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node that it is connected to.

    ``input_edges`` has two node columns. The smallest node of a component gets no row of its own.

    Alternates large-star and small-star steps until each component is a star (Kiveris et al., 2014).
    The number of iterations is logarithmic in the longest path, the edge count never increases, and
    a node's neighbours are always aggregated, never collected into a list.
    """
    node_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while True:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved="some(moved)"
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbour, if it has one."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    updated_edges = lookup_join(
        edges, aggregate(edges, ["high"], lowest="min(low)"), "high"
    ).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return aggregate(updated_edges, ["high", "low"], moved="some(moved)")
