"""Star-schema reports: enrichment, adjacency roll-ups, top-k and dashboard breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break every tie), numbered from 1.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator that keeps only
    ``k`` rows per task, so no full sort of the input is needed; the numbering
    window then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_count(
    df: DataFrame, key: str, unit: str, k: int = 5, out: str = "total_matches", where: Column | None = None
) -> DataFrame:
    """Keys with the most distinct ``unit`` values (among rows meeting ``where``); ties by key
    ascending; NULL keys left out."""
    src = df if where is None else df.filter(where)
    counts = src.filter(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct(unit).alias(out))
    return top_k(counts, [F.col(out).desc(), F.col(key).asc()], k).select("rank", key, out)


def top_by_average(df: DataFrame, key: str, measure: str, k: int = 5, out: str = "avg") -> DataFrame:
    """Keys with the highest mean ``measure`` (NULLs ignored; keys with none left out)."""
    means = df.filter(F.col(measure).isNotNull()).groupBy(key).agg(F.avg(F.col(measure).cast("double")).alias(out))
    return top_k(means, [F.col(out).desc(), F.col(key).asc()], k).select("rank", key, out)


def top_per_group(df: DataFrame, group: str, item: str, count_col: str = "n") -> DataFrame:
    """Per ``group``, the ``item`` with the most rows (ties by item ascending) and that count.

    Counted with one aggregation, then reduced with a ``min`` over
    ``(-count, item)`` structs, which aggregates partially instead of ranking
    all items of a group in one task.
    """
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias(count_col))
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(item).alias("item"))).alias("b"))
    return best.select(group, F.col("b.item").alias(item), (-F.col("b.neg")).alias(count_col))


def breakdown(df: DataFrame, sheets: Mapping[str, tuple[Column, Column | None]], unit: str) -> DataFrame:
    """Distinct ``unit`` values per value of each sheet's dimension, with the share of the sheet.

    ``sheets`` maps a sheet name to ``(dimension, filter)``; the value is shown as
    text and NULL is its own group.  All sheets come from one scan: every row is
    expanded to one ``(sheet, value)`` entry per sheet it belongs to, then one
    aggregation counts them; the per-sheet totals are a window over the small
    counted result, partitioned by sheet.
    """
    entries = []
    for name, (dim, where) in sheets.items():
        entry = F.struct(F.lit(name).alias("sheet"), dim.cast("string").alias("value"))
        entries.append(entry if where is None else F.when(F.coalesce(where, F.lit(False)), entry))
    expanded = df.select(F.col(unit), F.explode(F.array_compact(F.array(*entries))).alias("e"))
    counts = expanded.groupBy(F.col("e.sheet").alias("sheet"), F.col("e.value").alias("value")).agg(
        F.countDistinct(unit).alias("matches")
    )
    total = Window.partitionBy("sheet")
    return counts.select("sheet", "value", "matches", (F.col("matches") / F.sum("matches").over(total)).alias("share"))


def pair_activity(events: DataFrame, left: str, right: str, collect: str) -> DataFrame:
    """Per (left, right) pair: rows and the sorted distinct non-NULL ``collect`` values."""
    return events.filter(F.col(left).isNotNull() & F.col(right).isNotNull()).groupBy(left, right).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sort_array(F.collect_set(collect)).alias(f"{collect}s"),
    )


def adjacency_rollup(pairs: DataFrame, key: str, member: str, measure: str = "event_count") -> DataFrame:
    """From one-row-per-pair activity: members per key, their summed measure and the largest one."""
    return pairs.groupBy(key).agg(
        F.countDistinct(member).alias("n_members"),
        F.sum(measure).alias("total"),
        F.max(measure).alias("largest"),
    )


def attach_attributes(events: DataFrame, dim: DataFrame, on: str, attributes: Mapping[str, str]) -> DataFrame:
    """Keep every event and add attributes of its dimension rows, NULL where there is none.

    ``attributes`` maps new column names to columns of ``dim``.  Events without
    a key can't match; each gets a key of its own that no dimension row has, so
    that they don't all meet in one task of the join.
    """
    without_key = F.concat(F.lit("none "), F.xxhash64(*events.columns).cast("string"))
    keyed = events.withColumn("_key", F.coalesce(F.col(on).cast("string"), without_key))
    rows = dim.where(F.col(on).isNotNull()).select(
        F.col(on).cast("string").alias("_key"), *(F.col(c).alias(name) for name, c in attributes.items())
    )
    return keyed.join(rows, "_key", "left").drop("_key")


def star_join(
    facts: DataFrame,
    dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to its dimensions in order, facts first.

    Spark broadcasts small dimensions by their size statistics; tables bucketed
    alike on the key join without an exchange.
    """
    out = facts
    for dim, on in dims:
        out = out.join(dim, on, how)
    return out


def restated_counts(known: DataFrame, new: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Totals of the keys that occur in ``new``: their last known total plus the new count.

    ``known`` may hold several earlier totals of a key; as totals only grow,
    the largest is the last.  NULL keys are keys like others.
    """
    before = known.select(*keys, F.col(count).alias("known"), F.lit(None).cast("long").alias("new"))
    added = new.select(*keys, F.lit(None).cast("long").alias("known"), F.col(count).alias("new"))
    totals = before.unionByName(added).groupBy(*keys).agg(F.max("known").alias("known"), F.sum("new").alias("new"))
    return totals.where("new is not null").select(*keys, (F.coalesce("known", F.lit(0)) + F.col("new")).alias(count))
