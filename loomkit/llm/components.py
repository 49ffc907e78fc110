"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.workspace import checkpoint_root

# A table of fewer edges than this for each core is kept in one partition a core.
EDGES = 1 << 18


def _towards_minimum(edges: DataFrame, keep: object) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` that ``keep`` accepts to the smallest of ``a`` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the edges ``(a, b)``; a component is named by its smallest id.

    Each pass links every id's larger neighbours, then its smaller ones, to the
    smallest id known to it, until every component is a star around its
    smallest id.  Passes grow with the logarithm of the longest path.  Only
    edge rows are shuffled, and each pass ends in a reliable checkpoint.
    Edges with a null end and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = ordered.distinct().checkpoint()
    state, seen = _fingerprint(current), None
    cores = edges.sparkSession.sparkContext.defaultParallelism
    while state != seen:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_minimum(both, F.col("b") > F.col("a")).where("a <> b").distinct()
        # Every node also keeps a link to its own minimum, so that no component falls apart.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select("a", F.col("low").alias("b"))
        )
        # Every pass reads the edges several times, which takes long in many nearly empty partitions.
        current = small.where("a <> b").distinct().coalesce(max(cores, state[0] // EDGES)).checkpoint()
        state, seen = _fingerprint(current), state
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
