"""Property-graph modelling: vertex and edge tables with string-map properties.

Vertices are keyed by ``(identifier, type)``; edges by both endpoints and the
edge type.  Properties are ``map<string,string>`` so that heterogeneous
attributes share one column; NULL attributes stay NULL under their key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.workspace import checkpoint_root

# Pairs that one task forms and sums, about 100 bytes of memory each.
PAIRS_PER_TASK = 1_000_000


def as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def rounded_text(col: Column | str) -> Column:
    """A number rounded to an integer, as decimal text (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double")).cast("long").cast("string")


def properties(props: Mapping[str, Column]) -> Column:
    """A ``map<string,string>`` from property names to (already textual) columns."""
    parts = []
    for k, v in props.items():
        parts.extend([F.lit(k), v.cast("string")])
    return F.create_map(*parts)


def build_vertices(df: DataFrame, identifier: Column, vtype: str, props: Mapping[str, Column]) -> DataFrame:
    """One ``(identifier, type, properties)`` row per input row."""
    return df.select(identifier.alias("identifier"), F.lit(vtype).alias("type"), properties(props).alias("properties"))


def build_edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: Column | str,
    props: Mapping[str, Column],
) -> DataFrame:
    """One typed edge per input row, with properties."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        subject.cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        et.alias("edge_type"),
        properties(props).alias("properties"),
    )


def cooccurrence_edges(
    df: DataFrame,
    event: str,
    member: str,
    side: str,
    measure: str,
    same_label: str = "shares_team",
    other_label: str = "plays_against",
    hot_members: int = 5_000,
) -> DataFrame:
    """Each pair of members that share an event, once per pair (subject id > object id).

    Pairs are labelled ``same_label`` when both sides are equal and not NULL,
    otherwise ``other_label``; per pair and label: distinct events and each
    member's summed measure (NULL as 0).

    The pairs come from a self equi-join on the event key with a ``>``
    residual.  There are many more of them than rows, and summing them within a
    task seldom merges any, so events are dealt to as many tasks as the number
    of pairs needs, which one small job counts beforehand.

    An ordinary event pairs up inside one task.  An event with more
    than ``hot_members`` rows would put a quadratic amount of work on one task,
    so its left side is split into ``ceil(rows / hot_members)`` salt groups by a
    hash of the member and its right side is copied once per salt group: every
    left row still meets every right row exactly once, but in as many tasks as
    there are salt groups.  The hot-event list holds at most
    ``rows / hot_members`` entries and is joined without a hint: adaptive
    execution broadcasts it when its measured size is small and keeps a
    shuffled join otherwise.
    """
    base = df.select(event, member, side, measure)
    sizes = base.where(F.col(event).isNotNull()).groupBy(event).agg(F.count(F.lit(1)).alias("_n"))
    possible, largest = sizes.agg(F.sum(F.col("_n").cast("double") * F.col("_n") / 2), F.max("_n")).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil((possible or 0) / PAIRS_PER_TASK))
    if (largest or 0) > hot_members:
        hot = sizes.filter(F.col("_n") > hot_members).select(
            event, F.ceil(F.col("_n") / F.lit(hot_members)).cast("int").alias("_salts")
        )
        tagged = base.join(hot, event, "left").withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1)))
    else:
        tagged = base.withColumn("_salts", F.lit(1))
    a = tagged.select(
        *[F.col(c).alias(f"a_{c}") for c in base.columns],
        F.pmod(F.xxhash64(F.col(member)), F.col("_salts")).cast("int").alias("a_salt"),
    ).repartition(tasks, f"a_{event}", "a_salt")
    b = tagged.select(
        *[F.col(c).alias(f"b_{c}") for c in base.columns],
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("b_salt"),
    ).repartition(tasks, f"b_{event}", "b_salt")
    on = (
        (F.col(f"a_{event}") == F.col(f"b_{event}"))
        & (F.col("a_salt") == F.col("b_salt"))
        & (F.col(f"a_{member}") > F.col(f"b_{member}"))
    )
    pairs = a.join(b, on)
    same = F.col(f"a_{side}").isNotNull() & (F.col(f"a_{side}") == F.col(f"b_{side}"))
    pairs = pairs.withColumn("edge_type", F.when(same, same_label).otherwise(other_label))
    return pairs.groupBy(
        F.col(f"a_{member}").alias("subject_id"), F.col(f"b_{member}").alias("object_id"), "edge_type"
    ).agg(
        F.countDistinct(f"a_{event}").alias("num_games"),
        F.sum(F.coalesce(F.col(f"a_{measure}").cast("double"), F.lit(0.0))).alias("subject_points"),
        F.sum(F.coalesce(F.col(f"b_{measure}").cast("double"), F.lit(0.0))).alias("object_points"),
    )


def distances(members: DataFrame, node: str, group: str, start: object) -> DataFrame:
    """Fewest links from ``start`` to every node; two nodes are linked if some group has both.

    ``members`` has one row per node and group.  Each step looks up the groups
    of the nodes reached last, then the members of those groups, so pairs of
    nodes are never formed, however large a group is.  A node that no chain of
    links reaches gets NULL.  Every step ends in a reliable checkpoint; there
    are as many steps as the largest distance.
    """
    checkpoint_root(members.sparkSession)
    pairs = members.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct().checkpoint()
    nodes = members.select(node).distinct()
    reached = newest = nodes.where(F.col(node) == F.lit(start)).withColumn("distance", F.lit(0))
    step = 0
    while not newest.isEmpty():
        step += 1
        groups = pairs.join(newest, node, "left_semi").select(group).distinct()
        found = pairs.join(groups, group, "left_semi").select(node).distinct()
        newest = found.join(reached, node, "left_anti").withColumn("distance", F.lit(step)).checkpoint()
        reached = reached.unionAll(newest)
    return nodes.join(reached, node, "left")
