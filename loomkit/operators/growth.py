"""Growth accounting and retention.

Each user seen so far has, per day, a daily and a weekly lifecycle state.
With ``g`` the number of days from the latest active day *before* today to
today:

===========  ==========================  ===========================================
today        daily state                 weekly state
===========  ==========================  ===========================================
first seen   New                         New
active       g = 1 Retained, else        g <= 7 Retained, else Resurrected
             Resurrected
inactive     g = 1 Churned, else Stale   g <= 7 Retained, g = 8 Churned, else Stale
===========  ==========================  ===========================================

``growth_step`` advances yesterday's states by one day; ``growth_backfill``
produces every day in one pass; both agree.  The retention functions
summarise the states by days since first activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = (
    "first_active_date", "last_active_date", "daily_active_state", "weekly_active_state", "dates_active", "date",
)
ACTIVE_STATES = ("New", "Retained", "Resurrected")


def _states(is_new: str, active: str, gap: str) -> tuple[str, str]:
    """Daily and weekly state as SQL text, from whether a key is new or active and the days since it was last active."""
    daily = (
        f"CASE WHEN {is_new} THEN 'New' WHEN {active} AND {gap} = 1 THEN 'Retained' WHEN {active} THEN 'Resurrected' "
        f"WHEN {gap} = 1 THEN 'Churned' ELSE 'Stale' END"
    )
    weekly = (
        f"CASE WHEN {is_new} THEN 'New' WHEN {active} AND {gap} <= 7 THEN 'Retained' WHEN {active} THEN 'Resurrected' "
        f"WHEN {gap} <= 7 THEN 'Retained' WHEN {gap} = 8 THEN 'Churned' ELSE 'Stale' END"
    )
    return daily, weekly


def growth_step(prev: DataFrame | None, active: DataFrame, key: str, day_col: str = "event_date") -> DataFrame:
    """States of one day from the stored states of the day before and the activity of that day alone.

    A full outer join of yesterday's states with the day's distinct keys.  A
    daily job plans one step per day, and for small days planning takes longer
    than the work.  The columns are therefore SQL text, planned in a few calls,
    and the day comes from the data: a date in the text would make Spark
    compile every step anew.
    """
    today = active.groupBy(F.col(key).alias("c_key")).agg(F.max(day_col).alias("c_date"))
    if prev is None:
        kind = active.schema[key].dataType.simpleString()
        types = {"p_key": kind, "p_first": "date", "p_last": "date", "p_dates": "array<date>", "p_date": "date"}
        joined = today.selectExpr(*(f"CAST(NULL AS {t}) AS {c}" for c, t in types.items()), "c_key", "c_date")
    else:
        before = prev.selectExpr(
            f"{key} AS p_key", "first_active_date AS p_first", "last_active_date AS p_last", "dates_active AS p_dates",
            "date AS p_date",
        )
        joined = before.join(today, F.expr("p_key = c_key"), "full_outer")
    date = "coalesce(c_date, date_add(p_date, 1))"
    daily, weekly = _states("p_first IS NULL", "c_key IS NOT NULL", f"datediff({date}, p_last)")
    return joined.selectExpr(
        f"coalesce(p_key, c_key) AS {key}",
        "coalesce(p_first, c_date) AS first_active_date",
        "coalesce(c_date, p_last) AS last_active_date",
        f"{daily} AS daily_active_state",
        f"{weekly} AS weekly_active_state",
        "concat(coalesce(p_dates, array()), CASE WHEN c_key IS NOT NULL THEN array(c_date) ELSE array() END) AS dates_active",
        f"{date} AS date",
    )


def _states_at_date(rows: DataFrame, key: str) -> DataFrame:
    """States for rows holding a key's sorted active days (``_days``) and a ``date`` to label."""
    upto = F.filter("_days", lambda d: d <= F.col("date"))
    before = F.filter("_days", lambda d: d < F.col("date"))
    rows = rows.withColumn("dates_active", upto).withColumn("_before", before)
    daily, weekly = _states(
        "size(_before) = 0", "element_at(dates_active, -1) = date", "datediff(date, try_element_at(_before, -1))"
    )
    return rows.select(
        key,
        F.element_at("_days", 1).alias("first_active_date"),
        F.element_at("dates_active", -1).alias("last_active_date"),
        F.expr(daily).alias("daily_active_state"),
        F.expr(weekly).alias("weekly_active_state"),
        "dates_active",
        "date",
    )


def _active_days(active: DataFrame, key: str, day_col: str, through: dt.date) -> DataFrame:
    return active.filter(F.col(day_col) <= F.lit(through)).groupBy(key).agg(
        F.sort_array(F.collect_set(day_col)).alias("_days")
    )


def growth_backfill(active: DataFrame, key: str, day_col: str, last_day: dt.date) -> DataFrame:
    """Every day's states from each key's first active day to ``last_day``, in one pass.

    Each key's distinct active days are collected once (bounded by the number of
    days), then one row per day is cut from that list.
    """
    per_key = _active_days(active, key, day_col, last_day)
    rows = per_key.withColumn("date", F.explode(F.sequence(F.element_at("_days", 1), F.lit(last_day))))
    return _states_at_date(rows, key)


def growth_snapshot(active: DataFrame, key: str, day_col: str, day: dt.date) -> DataFrame:
    """The states of one ``day`` for every key first active on or before it, in one pass over the activity."""
    return _states_at_date(_active_days(active, key, day_col, day).withColumn("date", F.lit(day)), key)


def state_counts(states: DataFrame) -> DataFrame:
    """Users per date, kind (daily or weekly) and state that occurs."""
    kinds = F.array(
        F.struct(F.lit("daily").alias("kind"), F.col("daily_active_state").alias("state")),
        F.struct(F.lit("weekly").alias("kind"), F.col("weekly_active_state").alias("state")),
    )
    return (
        states.select("date", F.inline(kinds))
        .groupBy("date", "kind", "state")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def retention_curve(states: DataFrame, cohort: bool = False) -> DataFrame:
    """Per days since first activity (and per cohort): rows and the share in an active state."""
    keys = ["first_active_date"] if cohort else []
    age = F.datediff("date", "first_active_date").alias("days_since_first_active")
    active = F.col("daily_active_state").isin(*ACTIVE_STATES)
    return states.groupBy(*keys, age).agg(
        F.count(F.lit(1)).alias("n_users"),
        (F.count_if(active) / F.count(F.lit(1))).alias("pct_active"),
    )


def retention_from_activity(active: DataFrame, key: str, day_col: str, last_day: dt.date, cohort: bool = False) -> DataFrame:
    """``retention_curve`` computed from the distinct active (key, day) pairs without materialising
    the key-by-day states.

    A key counts at age ``a`` when ``first + a <= last_day``, so the age
    population is a sum of cohort sizes; active counts come from the active
    pairs themselves.  Work is proportional to the activity, not keys x days.
    """
    a = active.filter(F.col(day_col) <= F.lit(last_day)).select(key, day_col).distinct()
    first = a.groupBy(key).agg(F.min(day_col).alias("first_active_date"))
    aged = a.join(first, key).select(
        "first_active_date", F.datediff(F.col(day_col), F.col("first_active_date")).alias("days_since_first_active")
    )
    act = aged.groupBy("first_active_date", "days_since_first_active").agg(F.count(F.lit(1)).alias("n_active"))
    cohorts = first.groupBy("first_active_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    ages = cohorts.select(
        "first_active_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day), F.col("first_active_date")))).alias(
            "days_since_first_active"
        ),
    )
    per_cohort = ages.join(act, ["first_active_date", "days_since_first_active"], "left").select(
        "first_active_date",
        "days_since_first_active",
        F.col("cohort_size").alias("n_users"),
        F.coalesce(F.col("n_active"), F.lit(0)).alias("n_active"),
    )
    if cohort:
        return per_cohort.select(
            "first_active_date",
            F.col("days_since_first_active").cast("int"),
            F.col("n_users").cast("long"),
            (F.col("n_active") / F.col("n_users")).alias("pct_active"),
        )
    return per_cohort.groupBy(F.col("days_since_first_active").cast("int").alias("days_since_first_active")).agg(
        F.sum("n_users").cast("long").alias("n_users"),
        (F.sum("n_active") / F.sum("n_users")).alias("pct_active"),
    )


def state_counts_from_activity(active: DataFrame, key: str, day_col: str, last_day: dt.date) -> DataFrame:
    """``state_counts`` of the growth-accounting states, computed from the activity alone.

    Work is proportional to the distinct active (key, day) pairs, not to keys x
    days.  Active days are labelled from the gap to the key's previous active
    day.  Each run of inactive days after an active day contributes ranges
    (Churned, Stale; weekly Retained, Churned, Stale) as +1/-1 boundary events;
    a running sum over the small per-day event table turns them into daily counts.
    """
    a = active.filter(F.col(day_col) <= F.lit(last_day)).select(key, F.col(day_col).alias("d")).distinct()
    w = Window.partitionBy(key).orderBy("d")
    a = a.withColumn("prev", F.lag("d").over(w)).withColumn("next", F.lead("d").over(w))
    g = F.datediff("d", "prev")
    daily = F.when(F.col("prev").isNull(), "New").when(g == 1, "Retained").otherwise("Resurrected")
    weekly = F.when(F.col("prev").isNull(), "New").when(g <= 7, "Retained").otherwise("Resurrected")
    on_active = a.select(
        F.col("d").alias("date"),
        F.inline(F.array(
            F.struct(F.lit("daily").alias("kind"), daily.alias("state")),
            F.struct(F.lit("weekly").alias("kind"), weekly.alias("state")),
        )),
    ).groupBy("date", "kind", "state").agg(F.count(F.lit(1)).alias("users"))

    end = F.least(F.coalesce(F.date_sub("next", 1), F.lit(last_day)), F.lit(last_day))

    def span(kind: str, state: str, lo: int, hi: int | None) -> Column:
        start = F.date_add("d", lo)
        stop = end if hi is None else F.least(F.date_add("d", hi), end)
        return F.when(start <= stop, F.struct(F.lit(kind).alias("kind"), F.lit(state).alias("state"),
                                              start.alias("start"), stop.alias("stop")))

    spans = a.select(F.explode(F.array_compact(F.array(
        span("daily", "Churned", 1, 1), span("daily", "Stale", 2, None),
        span("weekly", "Retained", 1, 7), span("weekly", "Churned", 8, 8), span("weekly", "Stale", 9, None),
    ))).alias("s")).select("s.*")
    edges = spans.select("kind", "state", F.col("start").alias("date"), F.lit(1).alias("delta")).unionByName(
        spans.select("kind", "state", F.date_add("stop", 1).alias("date"), F.lit(-1).alias("delta"))
    ).groupBy("kind", "state", "date").agg(F.sum("delta").alias("delta"))
    ordered = Window.partitionBy("kind", "state").orderBy("date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = edges.withColumn("users", F.sum("delta").over(running)).withColumn(
        "until", F.least(F.coalesce(F.date_sub(F.lead("date").over(ordered), 1), F.lit(last_day)), F.lit(last_day))
    ).filter((F.col("users") > 0) & (F.col("date") <= F.col("until")))
    on_idle = levels.select(
        F.explode(F.sequence("date", "until")).alias("date"), "kind", "state", "users"
    )
    return on_active.unionByName(on_idle).groupBy("date", "kind", "state").agg(F.sum("users").cast("long").alias("users"))
