"""Sessionization of event rows per key with an inactivity gap, and session statistics.

A session is a maximal run of a key's events in which consecutive events are
at most ``gap`` apart; a gap of more than ``gap`` starts a new session.  It
starts at its first event and ends ``gap`` after its last.

The batch algorithm is built to survive a hot key (one key may hold a large
share of all rows).  Rows are cut into ``(key, time bucket)`` slices, each
slice is ordered locally, and only one summary row per slice is chained per
key to stitch sessions that cross bucket edges.  No task ever holds all rows
of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int = 300,
    bucket_seconds: int = 900,
) -> DataFrame:
    """One row per session: ``keys``, ``session_start``, ``session_end`` (last event + gap), ``event_count``.

    Rows with a NULL ``ts`` are ignored; NULL key parts form their own groups.
    ``bucket_seconds`` only changes how work is split, never the result.
    """
    if bucket_seconds < gap_seconds:
        raise ValueError("bucket_seconds must be at least gap_seconds")
    keys = list(keys)
    gap_us = gap_seconds * 1_000_000
    e = df.filter(F.col(ts).isNotNull()).select(*keys, F.unix_micros(F.col(ts)).alias("_us"))
    e = e.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    w_slice = Window.partitionBy(*keys, "_b").orderBy("_us")
    prev = F.lag("_us").over(w_slice)
    e = e.withColumn("_prev", prev).withColumn("_inner_start", F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap_us))

    # one summary row per slice, chained per key to decide whether a slice continues the previous one
    summ = e.groupBy(*keys, "_b").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col("_us"))).alias("_last_inner_start"),
    )
    w_key = Window.partitionBy(*keys).orderBy("_b")
    summ = summ.withColumn("_cont", F.coalesce(F.col("_first") - F.lag("_last").over(w_key) <= gap_us, F.lit(False)))
    true_start = F.greatest(F.col("_last_inner_start"), F.when(~F.col("_cont"), F.col("_first")))
    summ = summ.withColumn("_slice_start", true_start).withColumn(
        "_carry_in", F.max("_slice_start").over(w_key.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*keys, "_b", "_cont", "_carry_in")

    s = summ.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_b").alias("_s_b"), "_cont", "_carry_in")
    cond = F.col("_b") == F.col("_s_b")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    rows = e.join(s, cond, "inner")
    row_is_start = F.col("_inner_start") | (F.col("_prev").isNull() & ~F.col("_cont"))
    rows = rows.withColumn("_start_here", F.when(row_is_start, F.col("_us")))
    # a range frame takes rows with the same timestamp as peers: they always share a session, and the
    # order of tied rows in this window need not be the order the ``lag`` above saw
    running = F.max("_start_here").over(w_slice.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_sess", F.coalesce(running, F.col("_carry_in")))
    out = rows.groupBy(*keys, "_sess").agg(F.count(F.lit(1)).alias("event_count"), F.max("_us").alias("_end"))
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_sess")).alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap_us)).alias("session_end"),
        F.col("event_count").cast("long").alias("event_count"),
    )


def session_steps(
    df: DataFrame, keys: Sequence[str], ts: str, item: str, gap_seconds: int = 300, slice_seconds: int = 900
) -> DataFrame:
    """Steps of each session from one row's ``item`` to the next row's: columns ``item`` and ``next_item``.

    A session also steps from NULL to its first item and from its last one to
    NULL.  Rows at the same time are ordered by ``item``; rows without a time or
    an item are ignored.  Only the first and the last row of each slice of time
    are brought together per key, so a busy key is spread over many tasks.
    """
    row = F.struct(F.unix_micros(ts).alias("at"), F.col(item).alias("item")).alias("row")
    rows = df.where(F.col(ts).isNotNull() & F.col(item).isNotNull()).select(
        *keys, F.floor(F.unix_micros(ts) / F.lit(slice_seconds * 1_000_000)).alias("slice"), row
    )
    within = Window.partitionBy(*keys, "slice").orderBy("row")
    inner = rows.select(F.lag("row").over(within).alias("before"), F.col("row").alias("after")).where("before is not null")
    ends = rows.groupBy(*keys, "slice").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    along = Window.partitionBy(*keys).orderBy("slice")
    entry = F.struct(F.lag("last").over(along).alias("before"), F.col("first").alias("after"))
    # The last slice of a key is followed by nothing.
    leaving = F.when(F.lead("slice").over(along).isNull(), F.col("last"))
    exit_ = F.struct(leaving.alias("before"), F.lit(None).cast(rows.schema["row"].dataType).alias("after"))
    edges = ends.select(F.array(entry, exit_).alias("edges")).select(F.inline("edges"))
    pairs = inner.unionByName(edges)

    def step(one, other):
        return F.struct(one.alias("item"), other.alias("next_item"))

    before, after, nothing = F.col("before.item"), F.col("after.item"), F.lit(None).cast(df.schema[item].dataType)
    near = F.col("after.at") - F.col("before.at") <= gap_seconds * 1_000_000
    steps = F.when(near, F.array(step(before, after))).otherwise(F.array(step(before, nothing), step(nothing, after)))
    return pairs.select(F.explode(steps).alias("step")).select("step.*").where("item is not null or next_item is not null")


def session_stats(sessions: DataFrame, key: str, only: Sequence[str] | None = None) -> DataFrame:
    """Per key: number of sessions and mean, minimum and maximum events per session."""
    s = sessions if only is None else sessions.filter(F.col(key).isin(*only))
    return s.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.avg(F.col("event_count").cast("double")).alias("avg_events_per_session"),
        F.min("event_count").cast("long").alias("min_events"),
        F.max("event_count").cast("long").alias("max_events"),
    )

