"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, posexplode

from loanscope.llm.staging import ScratchTables, materialized


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given edges between integer nodes ``a`` and ``b``.

    The minimum nodes themselves are omitted. A node's neighbours are reduced to their minimum before any shuffle and
    never collected, and the number of iterations is logarithmic in the component size.
    """
    with ScratchTables(pairs_df.sparkSession, "components") as scratch:
        edges = scratch.save(
            "edges",
            _distinct_edges(pairs_df.select(greatest("a", "b"), F.least("a", "b"))),
        )
        while not _is_star_forest(edges):
            for contract in (_large_star, _small_star):
                # Materialize the minima so they get their own shuffle in the join, letting Spark split skewed keys.
                least = scratch.save(
                    "least", edges.groupBy("high").agg(F.min("low").alias("least"))
                )
                edges = scratch.save("edges", contract(edges, least))
        return materialized(edges.toDF("node", "component"))


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    return _distinct_edges(
        edges.join(least.toDF("low", "least"), "low", "left").select(
            "high", coalesce("least", "low")
        )
    )


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return _distinct_edges(
        edges.join(least, "high").select("low", "least").union(least)
    )


def _distinct_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.toDF("high", "low").filter("high != low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return not degrees_df.filter("is_high = 1 AND degree > 1").count()
