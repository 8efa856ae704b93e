"""Connected components by iterative graph contraction, materializing each step to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shopscout.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node reachable via ``edges`` (left, right).

    Component roots are omitted. Each iteration merges every node that has a smaller neighbour into the
    smallest one. This is an aggregation, so a node with millions of edges does not cause task skew.
    """
    edges = materialize(_normalise_edges(edges))
    labels = edges.select(
        col("right").alias("node"), col("left").alias("component")
    ).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("component")
        )
        roots = _compress_paths(materialize(parents))
        labels = materialize(relabel(labels, roots, "component").unionByName(roots))
        edges = materialize(
            _normalise_edges(relabel(relabel(edges, roots, "left"), roots, "right"))
        )
    return labels


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``labels`` with its ``component``."""
    lookup = labels.select(
        col("node").alias(column), col("component").alias("_component")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_component", column))
        .select(df.columns)
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Halve the paths in a forest by pointer jumping until every node points to its root."""
    while not parents.join(
        parents.select(col("node").alias("component")), "component", "left_semi"
    ).isEmpty():
        parents = materialize(relabel(parents, parents, "component"))
    return parents
