"""Cumulative snapshots and type-2 history on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from loomkit.functions.tiers import PLAYER_SCORING_TIERS, classify_tier
from loomkit.operators.dimensions import (
    backfill_cumulative,
    cumulate_step,
    first_last_ratio,
    scd2_backfill,
    scd2_increment,
    state_changes,
    unnest_history,
)

SEASONS = "player_name string, season int, gp float, pts float, reb float, ast float, height string"


def test_history_of_several_keys_with_a_gap_and_a_returning_value(spark):
    src = spark.createDataFrame(
        [("oak", 7, 2010, 3), ("oak", 7, 2011, 3), ("oak", 7, 2014, 3), ("oak", 7, 2015, 1), ("oak", 7, 2016, 3),
         ("oak", 8, 2011, None), ("elm", 7, 2012, 1), ("elm", 7, 2013, None), ("elm", 7, 2014, None)],
        "street string, house int, year int, grade int",
    )
    got = scd2_backfill(src, ["street", "house"], "year", ["grade"], start="since", end="until")
    assert {(r.street, r.house, r.since, r.until, r.grade) for r in got.collect()} == {
        ("oak", 7, 2010, 2014, 3), ("oak", 7, 2015, 2015, 1), ("oak", 7, 2016, 2016, 3), ("oak", 8, 2011, 2011, None),
        ("elm", 7, 2012, 2012, 1), ("elm", 7, 2013, 2014, None),
    }


def test_scd_returning_value_and_null_runs(spark):
    src = spark.createDataFrame(
        [("p", 1, "a"), ("p", 2, "b"), ("p", 3, "a"), ("p", 4, None), ("p", 5, None), ("p", 7, None)],
        "player_name string, s int, c string",
    )
    got = scd2_backfill(src, ["player_name"], "s", ["c"], start="st", end="en")
    rows = sorted(((r.st, r.en, r.c) for r in got.collect()))
    # A value that returns opens a new run; NULLs compare equal; a missing period does not split a run.
    assert rows == [(1, 1, "a"), (2, 2, "b"), (3, 3, "a"), (4, 7, None)]


def test_classify_tier_thresholds_are_strict_and_null_is_default(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (15.0,), (10.01,), (None,)], "pts double")
    got = [r[0] for r in df.select(classify_tier(F.col("pts"), PLAYER_SCORING_TIERS)).collect()]
    assert got == ["good", "star", "average", "average", "bad"]


def _rows(spark):
    return spark.createDataFrame(
        [
            ("a", 2000, 10.0, 21.0, 1.0, 1.0, None),
            ("a", 2001, 10.0, 12.0, 1.0, 1.0, "6-5"),
            ("a", 2003, 10.0, None, 1.0, 1.0, "6-6"),
            ("b", 2001, 5.0, 0.0, 1.0, 1.0, "7-0"),
            ("b", 2002, 5.0, 16.0, 1.0, 1.0, None),
            ("c", 2004, 1.0, 11.0, 1.0, 1.0, None),
        ],
        SEASONS,
    )


def test_season_steps_equal_the_one_pass_backfill(spark):
    rows = _rows(spark)
    fields = ("gp", "pts", "reb", "ast")
    back = backfill_cumulative(rows, "player_name", "season", 2004, fields, "pts", PLAYER_SCORING_TIERS)
    prev = None
    steps = []
    for season in range(2000, 2005):
        prev = cumulate_step(prev, rows, "player_name", "season", season, fields, "pts", PLAYER_SCORING_TIERS, static=["height"])
        prev = prev.sparkSession.createDataFrame(prev.collect(), prev.schema)
        steps.append(prev)
    union = steps[0]
    for s in steps[1:]:
        union = union.unionByName(s)
    cols = ["player_name", "current_season", "seasons", "scoring_class", "years_since_last_active", "is_active"]
    assertDataFrameEqual(union.select(*cols), back.select(*cols))
    # the older static value wins unless it is NULL
    last = {r.player_name: r.height for r in steps[-1].collect()}
    assert last == {"a": "6-5", "b": "7-0", "c": None}


def test_inactive_player_keeps_class_and_ages(spark):
    rows = _rows(spark)
    fields = ("gp", "pts", "reb", "ast")
    back = backfill_cumulative(rows, "player_name", "season", 2004, fields, "pts", PLAYER_SCORING_TIERS)
    b = {(r.player_name, r.current_season): r for r in back.collect()}
    assert b[("b", 2004)].scoring_class == "good" and b[("b", 2004)].years_since_last_active == 2
    assert b[("a", 2003)].scoring_class == "bad"  # NULL points
    assert not b[("a", 2002)].is_active and b[("a", 2002)].years_since_last_active == 1
    assert ("c", 2003) not in b


def test_increment_equals_backfill_across_gaps(spark):
    rows = _rows(spark)
    fields = ("gp", "pts", "reb", "ast")
    tracked = ["scoring_class", "is_active"]
    snaps = backfill_cumulative(rows, "player_name", "season", 2004, fields, "pts", PLAYER_SCORING_TIERS).cache()
    for season in (2001, 2002, 2003, 2004):
        hist = scd2_backfill(snaps.filter(F.col("current_season") <= season - 1), ["player_name"], "current_season", tracked)
        inc = scd2_increment(hist, snaps, ["player_name"], "current_season", season, tracked)
        full = scd2_backfill(snaps.filter(F.col("current_season") <= season), ["player_name"], "current_season", tracked)
        assertDataFrameEqual(inc.select(*full.columns), full)


def test_unnest_and_ratio(spark):
    rows = _rows(spark)
    snaps = backfill_cumulative(rows, "player_name", "season", 2004, ("gp", "pts", "reb", "ast"), "pts", PLAYER_SCORING_TIERS)
    snap = snaps.filter(F.col("current_season") == 2004)
    flat = unnest_history(snap, ["player_name"], "seasons")
    assert flat.count() == rows.count()
    ratios = {r.player_name: r.r for r in snap.select("player_name", first_last_ratio(snap, "seasons", "pts").alias("r")).collect()}
    assert ratios["a"] is None  # newest season has NULL points
    assert ratios["b"] == 16.0  # zero first-season points are read as 1
    assert ratios["c"] == 1.0


def test_state_changes(spark):
    snaps = spark.createDataFrame(
        [("p", 1, True), ("p", 2, True), ("p", 3, False), ("p", 4, False), ("p", 5, True)],
        "player_name string, season int, is_active boolean",
    )
    got = [r.player_state for r in state_changes(snaps, ["player_name"], "season").orderBy("season").collect()]
    assert got == ["New", "Continued Playing", "Retired", "Stayed Retired", "Returned from Retirement"]


def test_actor_year_steps_equal_one_pass_snapshots(spark):
    from loomkit.plans.actors import actor_snapshots, actor_year_step

    films = spark.createDataFrame(
        [("A", "a1", "F1", 2000, 10, 8.5, "t1"), ("A2", "a1", "F2", 2000, 5, 6.0, "t0"),
         ("A", "a1", "F3", 2002, 7, None, "t3"), ("B", "b1", "F4", 2001, 1, 7.5, "t4"),
         ("B", "b1", "F5", 2001, 2, None, "t5")],
        "actor string, actorid string, film string, year int, votes int, rating float, filmid string",
    )
    back = actor_snapshots(films, 2003).cache()
    prev = None
    for year in range(2000, 2004):
        prev = actor_year_step(prev, films, year)
        prev = prev.sparkSession.createDataFrame(prev.collect(), prev.schema)
        assertDataFrameEqual(prev.select(*back.columns), back.filter(F.col("current_year") == year))
    got = {r.actorid: r.quality_class for r in back.filter(F.col("current_year") == 2002).collect()}
    assert got == {"a1": "bad", "b1": "good"}  # an all-NULL mean rating is bad; inactive keeps its class
