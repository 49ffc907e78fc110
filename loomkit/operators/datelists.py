"""Date lists: the days each key was active, as an ordered ``array<date>``.

``cumulate_dates`` advances yesterday's snapshot by one day (full outer join
with the keys active today); ``datelist_backfill`` builds the snapshot of any
day in one pass.  Both give the same lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.common import merge_outer


def cumulate_dates(
    prev: DataFrame | None,
    active: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    list_col: str = "dates_active",
    date_col: str = "date",
    null_safe: bool = False,
) -> DataFrame:
    """Snapshot of ``day``: yesterday's lists with ``day`` appended for the keys in ``active``.

    ``active`` holds the distinct keys active on ``day``; inactive keys are
    carried forward unchanged.  With ``null_safe`` a NULL key part is a group of
    its own (for example a NULL browser type).
    """
    today = active.select(*keys).distinct().withColumn("_a", F.lit(True))
    if prev is None:
        prev = today.limit(0).select(*keys, F.array(F.lit(day)).alias(list_col))
    else:
        prev = prev.select(*keys, list_col)
    m = merge_outer(prev, today, keys, null_safe=null_safe)
    past = F.coalesce(F.col(f"p_{list_col}"), F.array().cast("array<date>"))
    new_list = F.when(F.col("c__a").isNotNull(), F.concat(past, F.array(F.lit(day)))).otherwise(F.col(f"p_{list_col}"))
    return m.select(*keys, new_list.alias(list_col), F.lit(day).alias(date_col))


def datelist_backfill(
    active: DataFrame,
    keys: Sequence[str],
    day_col: str,
    through: dt.date,
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """Snapshot of ``through`` in one pass: each key's distinct active days up to it, oldest first.

    ``collect_set`` is combined on the map side, so a hot key contributes one
    set of days per task rather than all its rows.
    """
    return (
        active.filter(F.col(day_col) <= F.lit(through))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(day_col)).alias(list_col))
        .withColumn(date_col, F.lit(through))
    )


def dates_to_map(df: DataFrame, keys: Sequence[str], attr: str, dates: str, out: str) -> DataFrame:
    """One ``map<attr, array<date>>`` per key from one row per key and attribute value."""
    return df.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(attr), F.col(dates))))).alias(out)
    )
