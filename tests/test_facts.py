"""Date lists, bitmaps, monthly arrays and growth accounting on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from loomkit.functions.bits import bits_in_range, datelist_to_bits, day_bit
from loomkit.operators.arrays import (
    append_daily_array,
    array_length_profile,
    array_to_daily,
    backfill_daily_array,
    backfill_month_arrays,
    sum_array_positions,
    upsert_day,
)
from loomkit.operators.datelists import cumulate_dates, datelist_backfill
from loomkit.operators.growth import (
    growth_backfill,
    growth_snapshot,
    growth_step,
    retention_curve,
    retention_from_activity,
    state_counts,
    state_counts_from_activity,
)

D = dt.date(2023, 3, 31)


def materialize(df):
    """Cut a test step's lineage by rebuilding it from its (small) rows."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def days_ago(*ks):
    return [D - dt.timedelta(days=k) for k in ks]


def test_bitmap_edges(spark):
    df = spark.createDataFrame(
        [(1, days_ago(0, 6, 7, 13, 14, 31, 32)), (2, days_ago(-1, 0, 0)), (3, [])],
        "u int, dates array<date>",
    )
    bits = datelist_to_bits(F.col("dates"), F.lit(D), 32, "msb")
    out = {r.u: r for r in df.select("u", bits.alias("b")).select(
        "u", "b", bits_in_range(F.col("b"), 0, 6).alias("l7"), bits_in_range(F.col("b"), 7, 13).alias("prev7"),
        F.bit_count("b").alias("l32")).collect()}
    assert out[1].b == (1 << 31) | (1 << 25) | (1 << 24) | (1 << 18) | (1 << 17) | 1
    assert (out[1].l7, out[1].prev7, out[1].l32) == (2, 2, 6)
    assert out[2].b == 1 << 31  # a future date is ignored, a repeated date sets its bit once
    assert out[3].b == 0
    lsb = df.select("u", F.aggregate("dates", F.lit(0).cast("long"), lambda a, d: a.bitwiseOR(day_bit(d, F.lit(D), 7, "lsb"))).alias("b"))
    assert {r.u: r.b for r in lsb.collect()} == {1: 1 | (1 << 6), 2: 1, 3: 0}


def _activity(spark):
    rows = [(1, "2023-01-01"), (1, "2023-01-02"), (1, "2023-01-04"), (1, "2023-01-12"), (1, "2023-01-13"),
            (2, "2023-01-03"), (2, "2023-01-03"), (3, "2023-01-10")]
    return spark.createDataFrame(rows, "user_id int, d string").select("user_id", F.to_date("d").alias("event_date"))


def test_daily_date_lists_equal_backfill(spark):
    act = _activity(spark).cache()
    prev = None
    for i in range(14):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        prev = materialize(cumulate_dates(prev, act.filter(F.col("event_date") == F.lit(day)), ["user_id"], day))
        back = datelist_backfill(act, ["user_id"], "event_date", day)
        assertDataFrameEqual(prev, back.select(*prev.columns))


def test_growth_steps_equal_backfill_and_states(spark):
    act = _activity(spark).cache()
    last = dt.date(2023, 1, 14)
    back = growth_backfill(act, "user_id", "event_date", last).cache()
    prev = None
    for i in range(14):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        prev = materialize(growth_step(prev, act.filter(F.col("event_date") == F.lit(day)), "user_id"))
        assertDataFrameEqual(prev, back.filter(F.col("date") == F.lit(day)).select(*prev.columns))
        assertDataFrameEqual(prev, growth_snapshot(act, "user_id", "event_date", day).select(*prev.columns))
    s = {(r.user_id, r.date.day): (r.daily_active_state, r.weekly_active_state) for r in back.collect()}
    assert s[(1, 1)] == ("New", "New")
    assert s[(1, 2)] == ("Retained", "Retained")
    assert s[(1, 3)] == ("Churned", "Retained")
    assert s[(1, 4)] == ("Resurrected", "Retained")
    assert s[(1, 5)] == ("Churned", "Retained")
    assert s[(1, 11)] == ("Stale", "Retained")  # 7 days after the last active day
    assert s[(1, 12)] == ("Resurrected", "Resurrected")  # gap of 8 days
    assert s[(2, 11)] == ("Stale", "Churned")  # 8 days after
    assert s[(2, 12)] == ("Stale", "Stale")
    assert (3, 9) not in s


def test_retention_fast_path_equals_states(spark):
    act = _activity(spark)
    last = dt.date(2023, 1, 14)
    states = growth_backfill(act, "user_id", "event_date", last)
    for cohort in (False, True):
        slow = retention_curve(states, cohort=cohort)
        fast = retention_from_activity(act, "user_id", "event_date", last, cohort=cohort)
        assertDataFrameEqual(fast.select(*slow.columns), slow.withColumn("n_users", F.col("n_users").cast("long")), checkRowOrder=False)


def test_state_counts_from_activity_equal_counted_states(spark):
    act = _activity(spark)
    for last in (dt.date(2023, 1, 12), dt.date(2023, 1, 30)):
        slow = state_counts(growth_backfill(act, "user_id", "event_date", last))
        fast = state_counts_from_activity(act, "user_id", "event_date", last)
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.select(*fast.columns).collect()))


def _hits(spark):
    rows = [(1, "2023-01-02", 3), (1, "2023-01-05", 2), (2, "2023-01-05", 7), (1, "2023-02-01", 1)]
    return spark.createDataFrame(rows, "user_id int, d string, hits long").select(
        "user_id", F.to_date("d").alias("event_date"), "hits")


def test_daily_array_steps_equal_backfill(spark):
    hits = _hits(spark).cache()
    prev = None
    for i in range(33):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        prev = materialize(append_daily_array(prev, hits.filter(F.col("event_date") == F.lit(day)), ["user_id"], "hits", day))
        back = backfill_daily_array(hits, ["user_id"], "event_date", "hits", day)
        assertDataFrameEqual(prev, back.select(*prev.columns))
    jan31 = backfill_daily_array(hits, ["user_id"], "event_date", "hits", dt.date(2023, 1, 31))
    r = {x.user_id: x for x in jan31.collect()}
    assert r[1].hit_array[:6] == [None, 3, None, None, 2, None] and len(r[1].hit_array) == 31
    assert r[1].first_found_date == dt.date(2023, 1, 2) and r[2].first_found_date == dt.date(2023, 1, 5)


def test_month_end_arrays_in_one_pass_equal_per_month_snapshots(spark):
    from loomkit.operators.arrays import backfill_month_end_arrays

    hits = _hits(spark)
    ends = [r[1] for r in hits.groupBy(F.trunc("event_date", "month")).agg(F.max("event_date")).collect()]
    want = None
    for end in ends:
        snap = backfill_daily_array(hits, ["user_id"], "event_date", "hits", end)
        want = snap if want is None else want.unionByName(snap)
    got = backfill_month_end_arrays(hits, ["user_id"], "event_date", "hits")
    assert len(ends) >= 2
    assertDataFrameEqual(got.select(*want.columns), want)


def test_upserts_are_idempotent_and_place_skipped_days(spark):
    hits = _hits(spark).cache()
    vals = {"metric_array": "hits"}
    order = [dt.date(2023, 1, d) for d in (1, 2, 3, 5, 4, 5, 6)]  # day 4 late, day 5 twice
    rows = None
    for day in order:
        today = hits.filter(F.col("event_date") == F.lit(day))
        rows = materialize(upsert_day(rows, today, ["user_id"], vals, day, "month_start", "float").drop("month_start"))
    back = backfill_month_arrays(hits, ["user_id"], "event_date", vals, dt.date(2023, 1, 6), "month_start", "float")
    assertDataFrameEqual(rows, back.drop("month_start").select(*rows.columns))
    assert {r.user_id: r.metric_array for r in rows.collect()}[2] == [0.0, 0.0, 0.0, 0.0, 7.0, 0.0]


def test_position_sums_and_daily_expansion(spark):
    df = spark.createDataFrame(
        [("north", [4, None, 6, 8]), ("north", [10]), ("south", [None, 2]), ("west", None)],
        "region string, visits array<int>",
    )
    got = sum_array_positions(df, ["region"], "visits", [1, 3, 4], ["first", "third", "fourth"], fill=0)
    assert {tuple(r) for r in got.collect()} == {("north", 14, 6, 8), ("south", 0, 0, 0), ("west", 0, 0, 0)}
    arrays = spark.createDataFrame(
        [("m", dt.date(2023, 1, 1), [1.0, None, 3.0, 4.0]), ("m", dt.date(2023, 1, 1), [2.0, 2.0])],
        "metric_name string, month_start date, metric_array array<float>",
    )
    daily = {r.date.day: r.total for r in array_to_daily(arrays, ["metric_name"], "month_start", "metric_array", 3).collect()}
    assert daily == {1: 3.0, 2: 2.0, 3: 3.0}
    prof = {r.array_length: r.num_rows for r in array_length_profile(arrays, "metric_array").collect()}
    assert prof == {4: 1, 2: 1}
