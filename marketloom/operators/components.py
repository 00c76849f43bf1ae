"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain converges in a number of
iterations logarithmic in its length, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.operators.joins import join_summary
from marketloom.operators.reshaping import explode_rows
from marketloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    parent_edges = materialize(
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr(*aliased_exprs(node="greatest(a, b)", parent="least(a, b)"))
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(least_parent="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_summary(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(least_parent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    return (
        join_summary(edges, _get_min_parents(edges), "node")
        .selectExpr(
            *aliased_exprs(
                node="IF(parent = least_parent, node, parent)", parent="least_parent"
            )
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = explode_rows(
        edges,
        [
            {"member": "node", "is_child": "true"},
            {"member": "parent", "is_child": "false"},
        ],
    )
    return (
        endpoints.groupBy("member")
        .agg(*aliased_columns(busy="bool_or(is_child) AND count(*) > 1"))
        .where("busy")
        .isEmpty()
    )
