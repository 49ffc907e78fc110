"""Dimensional modelling: cumulative snapshots and type-2 (SCD) history.

A *cumulative dimension* has one row per entity and period that carries the
entity's whole history as an ordered array of structs.  It can be advanced one
period at a time (``cumulate_step``: yesterday's snapshot full-outer-joined with
today's rows) or built for every period in one pass (``backfill_cumulative``:
collect each entity's history once, then explode the periods).  Both give the
same history, class, activity and years since last active.

A *type-2 history* has one row per run of unchanged tracked attributes, with
inclusive start and end periods.  ``scd2_backfill`` builds it in one pass from
snapshots; ``scd2_increment`` advances a stored history by one snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions.tiers import classify_tier
from loomkit.operators.common import merge_outer


def _empty_array_like(col: Column) -> Column:
    return F.slice(col, 1, 0)


def backfill_cumulative(
    facts: DataFrame,
    key: str,
    period: str,
    last: int,
    fields: Sequence[str],
    score: str,
    tiers: Sequence[tuple[float, str]],
    static: Sequence[str] = (),
    static_rule: str = "max",
    history: str = "seasons",
    period_out: str = "current_season",
    class_col: str = "scoring_class",
) -> DataFrame:
    """Every cumulative snapshot from each entity's first period to ``last`` in one pass.

    ``facts`` holds at most one row per ``key`` and ``period``.  Each entity's
    history is collected once (bounded by the number of periods), then one row per
    period is produced with the history filtered to that period.  Static columns
    take the largest non-NULL value over all rows (``static_rule='max'``) or the
    value of the earliest period where it is not NULL (``'first'``).
    """
    entry = F.struct(F.col(period).alias(period), *[F.col(f) for f in fields])
    if static_rule == "max":
        static_aggs = [F.max(c).alias(c) for c in static]
    elif static_rule == "first":
        static_aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(period))).alias(c) for c in static]
    else:
        raise ValueError("static_rule must be 'max' or 'first'")
    per_entity = facts.filter(F.col(period) <= F.lit(last)).groupBy(key).agg(
        F.sort_array(F.collect_list(entry)).alias("_hist"),
        F.min(period).alias("_first"),
        *static_aggs,
    )
    snap = per_entity.withColumn(period_out, F.explode(F.sequence(F.col("_first"), F.lit(last))))
    hist = F.filter(F.col("_hist"), lambda h: h[period] <= F.col(period_out))
    snap = snap.withColumn(history, hist)
    newest = F.element_at(F.col(history), -1)
    return snap.select(
        key,
        F.col(period_out).cast("int").alias(period_out),
        *static,
        history,
        classify_tier(newest[score], tiers).alias(class_col),
        (F.col(period_out) - newest[period]).cast("int").alias("years_since_last_active"),
        (newest[period] == F.col(period_out)).alias("is_active"),
    )


def cumulate_step(
    prev: DataFrame | None,
    cur: DataFrame,
    key: str,
    period: str,
    value: int,
    fields: Sequence[str],
    score: str,
    tiers: Sequence[tuple[float, str]],
    static: Sequence[str] = (),
    history: str = "seasons",
    period_out: str = "current_season",
    class_col: str = "scoring_class",
) -> DataFrame:
    """Advance a cumulative snapshot by one period.

    ``prev`` is the snapshot of the previous period (``None`` starts from
    nothing); ``cur`` holds this period's rows, one per key.  Active entities
    append one history entry and are re-classed; inactive ones keep history and
    class and age by one period.  For static columns the older value wins unless
    it is NULL.
    """
    entry_type = F.struct(F.col(period).cast("int").alias(period), *[F.col(f) for f in fields])
    today = cur.filter(F.col(period) == F.lit(value)).select(
        key, entry_type.alias("_entry"), *static, F.lit(True).alias("_active")
    )
    if prev is None:
        prev = today.limit(0).select(
            key,
            *static,
            F.array(F.col("_entry")).alias(history),
            F.lit(None).cast("string").alias(class_col),
            F.lit(None).cast("int").alias("years_since_last_active"),
        )
    else:
        prev = prev.select(key, *static, history, class_col, "years_since_last_active")
    m = merge_outer(prev, today, [key])
    active = F.col("c__active").isNotNull()
    past = F.coalesce(F.col(f"p_{history}"), _empty_array_like(F.array(F.col("c__entry"))))
    return m.select(
        key,
        F.lit(value).cast("int").alias(period_out),
        *[F.coalesce(F.col(f"p_{c}"), F.col(f"c_{c}")).alias(c) for c in static],
        F.when(active, F.concat(past, F.array(F.col("c__entry")))).otherwise(F.col(f"p_{history}")).alias(history),
        F.when(active, classify_tier(F.col("c__entry")[score], tiers)).otherwise(F.col(f"p_{class_col}")).alias(
            class_col
        ),
        F.when(active, F.lit(0)).otherwise(F.col("p_years_since_last_active") + 1).cast("int").alias(
            "years_since_last_active"
        ),
        active.alias("is_active"),
    )


def unnest_history(df: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """One row per history element, its fields as columns; an empty history gives none."""
    return df.select(*keys, F.inline(F.col(history)))


def first_last_ratio(df: DataFrame, history: str, field: str, zero_as: float = 1.0) -> Column:
    """Newest element's ``field`` over the first element's, with a zero first value read as ``zero_as``.

    Row-local array access, so it needs no shuffle.  NULL when either value is NULL.
    """
    first = F.try_element_at(F.col(history), F.lit(1))[field].cast("double")
    newest = F.try_element_at(F.col(history), F.lit(-1))[field].cast("double")
    denom = F.when(first == 0, F.lit(zero_as)).otherwise(first)
    return newest / denom


def _runs(snapshots: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(period)
    same = None
    for c in tracked:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    changed = F.when(F.lag(period).over(w).isNull() | ~same, 1).otherwise(0)
    return snapshots.withColumn("_chg", changed).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    at_end: Sequence[str] = (),
    start: str = "start_season",
    end: str = "end_season",
) -> DataFrame:
    """Collapse consecutive snapshots with equal tracked values (NULLs equal) into runs.

    A value that returns later opens a new run; a missing period does not split a
    run.  Columns in ``at_end`` take their value from the run's last period.  The
    window runs per entity over its own snapshots, which are bounded by the
    number of periods.
    """
    runs = _runs(snapshots.select(*keys, period, *tracked, *at_end), keys, period, tracked)
    return runs.groupBy(*keys, "_run").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in tracked],
        *[F.max_by(F.col(c), F.col(period)).alias(c) for c in at_end],
        F.min(period).alias(start),
        F.max(period).alias(end),
    ).drop("_run")


def scd2_increment(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    period: str,
    value: int,
    tracked: Sequence[str],
    at_end: Sequence[str] = (),
    start: str = "start_season",
    end: str = "end_season",
) -> DataFrame:
    """Advance a type-2 history by one snapshot (the one with ``period == value``).

    Each key's newest run is its open run.  Closed runs are kept; an open run
    with unchanged tracked values (NULLs equal) is extended to ``value``; a
    changed one stays as it was and a new run ``[value, value]`` follows; keys
    missing from the snapshot keep their runs; new keys open ``[value, value]``.
    Everything happens in one full outer join and one ``inline``.
    """
    cols = [*tracked, *at_end]
    newest = Window.partitionBy(*keys)
    h = history.select(*keys, *cols, start, end).withColumn(
        "_open", F.col(start) == F.max(start).over(newest)
    )
    closed = h.filter(~F.col("_open")).drop("_open")
    open_runs = h.filter(F.col("_open")).drop("_open")
    snap = snapshot.filter(F.col(period) == F.lit(value)).select(*keys, *cols, F.lit(True).alias("_seen"))
    m = merge_outer(open_runs, snap, keys, null_safe=True)
    has_open = F.col(f"p_{start}").isNotNull()
    seen = F.col("c__seen").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"p_{c}").eqNullSafe(F.col(f"c_{c}"))
    extend = has_open & seen & same
    old_row = F.struct(
        *[F.col(f"p_{c}").alias(c) for c in tracked],
        *[F.when(extend, F.col(f"c_{c}")).otherwise(F.col(f"p_{c}")).alias(c) for c in at_end],
        F.col(f"p_{start}").alias(start),
        F.when(extend, F.lit(value)).otherwise(F.col(f"p_{end}")).cast("int").alias(end),
    )
    new_row = F.struct(
        *[F.col(f"c_{c}").alias(c) for c in tracked],
        *[F.col(f"c_{c}").alias(c) for c in at_end],
        F.lit(value).cast("int").alias(start),
        F.lit(value).cast("int").alias(end),
    )
    rows = F.array_compact(
        F.array(F.when(has_open, old_row), F.when(seen & ~extend, new_row))
    )
    advanced = m.select(*keys, F.inline(rows))
    closed = closed.select(*keys, *tracked, *at_end, F.col(start).cast("int"), F.col(end).cast("int"))
    return closed.unionByName(advanced.select(*keys, *tracked, *at_end, start, end))


def state_changes(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    active: str = "is_active",
    labels: dict[str, str] | None = None,
    out: str = "player_state",
) -> DataFrame:
    """Label each period's change of activity against the previous period.

    The first period is ``new``; otherwise (previous, current) activity gives
    continued, retired, returned or stayed retired.
    """
    lab = {
        "new": "New",
        "continued": "Continued Playing",
        "retired": "Retired",
        "returned": "Returned from Retirement",
        "stayed": "Stayed Retired",
    }
    if labels:
        lab.update(labels)
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(active).over(w)
    cur = F.col(active)
    state = (
        F.when(F.lag(period).over(w).isNull(), lab["new"])
        .when(prev & cur, lab["continued"])
        .when(prev & ~cur, lab["retired"])
        .when(~prev & cur, lab["returned"])
        .otherwise(lab["stayed"])
    )
    return snapshots.select(*keys, period, state.alias(out))
