"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Every step is a partial aggregation and a join that Spark can split, so a high-degree node's edges
are never collected in one task. Edges are materialized after each iteration to keep plans short.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from truecurve.operators.joins import lookup
from truecurve.session import materialize_table


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    with_min = lookup(edges, _min_neighbours(edges, "root"), ["root"])
    return with_min.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min = lookup(edges, _min_neighbours(edges, "node"), ["node"])
    return with_min.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    is_violation = (F.max("points") == 1) & (count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(is_violation.alias("crossed"))
        .filter("crossed")
        .count()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``.

    ``edges`` has the long columns ``node`` and ``root``. The result is materialized and has no row
    for the smallest node of a component.
    """
    edges = materialize_table(
        edges.filter(col("node") != col("root"))
        .select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)))
    return edges
