"""Reduced facts: one row per key and month whose array position is the day of the month.

Three maintenance styles are offered:

* ``append_daily_array``: a daily snapshot that appends today's value to
  yesterday's array (NULL before first sight and on idle days);
* ``upsert_day``: a monthly row updated in place, writing the day at its own
  position (0 on idle days), so reruns and late days are idempotent;
* ``backfill_month_arrays``: the same monthly arrays built in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.common import merge_outer


def append_daily_array(
    prev: DataFrame | None,
    hits: DataFrame,
    keys: Sequence[str],
    value: str,
    day: dt.date,
    array_col: str = "hit_array",
) -> DataFrame:
    """Month-to-date snapshot of ``day`` from yesterday's snapshot (``None`` on the 1st).

    ``hits`` has one row per active key with today's ``value``.  The array gets
    one element per day of the month so far; idle days and days before the
    key's first sight are NULL.  ``first_found_date`` keeps the earliest active day.
    """
    dom = day.day
    month = day.replace(day=1)
    today = hits.select(*keys, F.col(value).cast("long").alias("_v"))
    if prev is None or dom == 1:
        prev = today.limit(0).select(
            *keys, F.array(F.col("_v")).alias(array_col), F.lit(None).cast("date").alias("first_found_date")
        )
    else:
        prev = prev.select(*keys, array_col, "first_found_date")
    m = merge_outer(prev, today, keys)
    past = F.coalesce(F.col(f"p_{array_col}"), F.array().cast("array<bigint>"))
    # pad a missing earlier day so that position i is always day i
    pad = F.array_repeat(F.lit(None).cast("long"), F.greatest(F.lit(dom - 1) - F.size(past), F.lit(0)))
    arr = F.concat(F.slice(F.concat(past, pad), 1, dom - 1) if dom > 1 else F.array().cast("array<bigint>"),
                   F.array(F.col("c__v")))
    active = F.col("c__v").isNotNull()
    first = F.least(F.col("p_first_found_date"), F.when(active, F.lit(day)))
    return m.select(
        *keys,
        arr.alias(array_col),
        F.lit(month).alias("month_start"),
        first.alias("first_found_date"),
        F.lit(day).alias("date_partition"),
    )


def backfill_daily_array(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value: str,
    as_of: dt.date,
    array_col: str = "hit_array",
) -> DataFrame:
    """The ``append_daily_array`` snapshot of ``as_of`` in one pass over the month's daily values."""
    month = as_of.replace(day=1)
    m = daily.filter((F.col(day_col) >= F.lit(month)) & (F.col(day_col) <= F.lit(as_of)))
    per_key = m.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day_col), F.col(value).cast("long")))).alias("_m"),
        F.min(day_col).alias("first_found_date"),
    )
    arr = F.transform(F.sequence(F.lit(1), F.lit(as_of.day)), lambda i: F.col("_m")[i])
    return per_key.select(
        *keys,
        arr.alias(array_col),
        F.lit(month).alias("month_start"),
        "first_found_date",
        F.lit(as_of).alias("date_partition"),
    )


def backfill_month_end_arrays(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value: str,
    array_col: str = "hit_array",
) -> DataFrame:
    """The ``append_daily_array`` snapshot of the last day with data in every month, in one pass.

    Each month's last day comes from one small aggregate (one row per month)
    joined back on the month, so every month is built from the same scan
    rather than one scan per month.
    """
    month = F.trunc(F.col(day_col), "month")
    rows = daily.filter(F.col(day_col).isNotNull()).withColumn("_month", month)
    ends = rows.groupBy("_month").agg(F.max(day_col).alias("_end"))
    per_key = rows.groupBy(*keys, "_month").agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day_col), F.col(value).cast("long")))).alias("_m"),
        F.min(day_col).alias("first_found_date"),
    )
    snap = per_key.join(ends, "_month")
    arr = F.transform(F.sequence(F.lit(1), F.dayofmonth(F.col("_end"))), lambda i: F.col("_m")[i])
    return snap.select(
        *keys,
        arr.alias(array_col),
        F.col("_month").alias("month_start"),
        "first_found_date",
        F.col("_end").alias("date_partition"),
    )


def upsert_day(
    month_rows: DataFrame | None,
    day_values: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, str],
    day: dt.date,
    month_col: str,
    element_type: str,
) -> DataFrame:
    """A month's rows after writing ``day``'s values at their own position.

    ``month_rows`` are the stored rows of the month of ``day`` (``None`` when the
    month is new); ``day_values`` has one row per key active that day.  Every
    row of the month is padded with 0 up to the day; the day's position is set to
    its value, or 0 for a key idle that day.  Rerunning a day, or running a
    skipped day later, writes the same position again.
    """
    dom = day.day
    month = day.replace(day=1)
    today = day_values.select(*keys, *[F.col(src).cast(element_type).alias(f"_{dst}") for dst, src in values.items()])
    today = today.withColumn("_seen", F.lit(True))
    if month_rows is None:
        month_rows = today.limit(0).select(
            *keys, *[F.array(F.col(f"_{dst}")).alias(dst) for dst in values]
        )
    else:
        month_rows = month_rows.select(*keys, *values.keys())
    m = merge_outer(month_rows, today, keys)
    out = []
    for dst in values:
        past = F.coalesce(F.col(f"p_{dst}"), F.array().cast(f"array<{element_type}>"))
        length = F.greatest(F.size(past), F.lit(dom))
        new_val = F.coalesce(F.col(f"c__{dst}"), F.lit(0).cast(element_type))
        arr = F.transform(F.sequence(F.lit(1), length), _write_position(past, new_val, dom, element_type))
        out.append(arr.alias(dst))
    return m.select(*keys, F.lit(month).alias(month_col), *out)


def _write_position(past, new_val, dom: int, element_type: str):
    def at(i):
        return F.when(i == F.lit(dom), new_val).otherwise(F.coalesce(F.try_element_at(past, i), F.lit(0).cast(element_type)))

    return at


def _lookup_or_zero(map_col: str, element_type: str):
    def at(i):
        return F.coalesce(F.col(map_col)[i], F.lit(0).cast(element_type))

    return at


def backfill_month_arrays(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str,
    values: Mapping[str, str],
    last_day: dt.date,
    month_col: str,
    element_type: str,
) -> DataFrame:
    """The ``upsert_day`` tables of every month in one pass, each array up to the month's
    last day or ``last_day``, whichever is earlier; idle days are 0."""
    d = daily.filter(F.col(day_col) <= F.lit(last_day)).withColumn(month_col, F.trunc(day_col, "month"))
    per_key = d.groupBy(*keys, month_col).agg(
        *[
            F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day_col), F.col(src).cast(element_type)))).alias(f"_m_{dst}")
            for dst, src in values.items()
        ]
    )
    month_end = F.least(F.last_day(F.col(month_col)), F.lit(last_day))
    n = F.dayofmonth(month_end)
    return per_key.select(
        *keys,
        month_col,
        *[F.transform(F.sequence(F.lit(1), n), _lookup_or_zero(f"_m_{dst}", element_type)).alias(dst) for dst in values],
    )


def sum_array_positions(
    df: DataFrame, keys: Sequence[str], array: str, positions: Sequence[int], names: Sequence[str], fill: int | None = 0
) -> DataFrame:
    """Sum chosen 1-based positions of an array over rows; a missing or NULL element counts ``fill``."""
    aggs = []
    for pos, name in zip(positions, names):
        v = F.try_element_at(F.col(array), F.lit(pos))
        if fill is not None:
            v = F.coalesce(v, F.lit(fill))
        aggs.append(F.sum(v).alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    if fill is not None:
        out = out.select(*keys, *[F.coalesce(F.col(n), F.lit(fill)).cast("long").alias(n) for n in names])
    return out


def array_to_daily(
    df: DataFrame, keys: Sequence[str], month_col: str, array: str, positions: int | None = None
) -> DataFrame:
    """Element-wise sum over rows, one dated row per array position (first ``positions`` only if given)."""
    arr = F.col(array) if positions is None else F.slice(F.col(array), 1, positions)
    exploded = df.select(*keys, month_col, F.posexplode(arr).alias("pos", "v"))
    summed = exploded.groupBy(*keys, month_col, "pos").agg(F.sum(F.coalesce(F.col("v"), F.lit(0))).alias("total"))
    return summed.select(
        *keys, month_col, F.date_add(F.col(month_col), F.col("pos")).alias("date"), F.col("total").cast("double").alias("total")
    )


def array_length_profile(df: DataFrame, array: str) -> DataFrame:
    """Rows per array length; a single length means the daily positions line up."""
    return df.groupBy(F.size(array).cast("int").alias("array_length")).agg(F.count(F.lit(1)).alias("num_rows"))
