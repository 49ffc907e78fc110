"""Building blocks shared by the operators: deduplication, merges and dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one whole row per key: the one that sorts first on ``order_by``.

    NULL key parts compare equal.  Implemented as a ``min`` over a struct led by
    the ordering columns, so partial aggregation collapses a hot key on the map
    side instead of sending all its rows to one task, as a window would.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_names = [f"_ord{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in payload]).select(*df.columns)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) are kept once."""
    return df.dropDuplicates()


def merge_outer(prev: DataFrame, cur: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Full outer join of yesterday's snapshot with today's rows on ``keys``.

    Columns are prefixed ``p_`` and ``c_``; the key columns are coalesced back to
    their names.  With ``null_safe`` a NULL key part matches a NULL.
    """
    p = prev.select(*[F.col(c).alias(f"p_{c}") for c in prev.columns])
    c = cur.select(*[F.col(x).alias(f"c_{x}") for x in cur.columns])
    cond = None
    for k in keys:
        e = p[f"p_{k}"].eqNullSafe(c[f"c_{k}"]) if null_safe else p[f"p_{k}"] == c[f"c_{k}"]
        cond = e if cond is None else cond & e
    joined = p.join(c, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"p_{k}"), F.col(f"c_{k}")).alias(k) for k in keys],
        *[F.col(f"p_{x}") for x in prev.columns if x not in keys],
        *[F.col(f"c_{x}") for x in cur.columns if x not in keys],
    )


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension.

    Spark broadcasts the dimension when its size statistics, or the size it
    turns out to have at run time, are below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return fact.join(dim, on, how)


def best_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one whole row per key: the one that sorts last on ``order_by`` (NULL lowest).

    Remaining columns break ties, so the choice never depends on row order.
    Aggregates partially on the map side, like ``first_per_key``.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_names = [f"_ord{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in payload]).select(*df.columns)
