"""Vertices, edges, top-k reports, breakdowns, adjacency roll-ups and cleaning on hand-built rows."""

import math
import re

import pytest
from pyspark.sql import functions as F

from loomkit.operators import graph
from loomkit.operators.cleaning import impute, normalize_names, validate
from loomkit.operators.common import best_per_key, first_per_key
from loomkit.operators.graph import as_text, build_vertices, cooccurrence_edges
from loomkit.operators.reports import adjacency_rollup, breakdown, pair_activity, top_by_count, top_per_group


def test_vertices_take_each_first_record_with_its_nulls(spark):
    # Invented clubs; the later records of club 31 differ and must not leak into its vertex.
    clubs = spark.createDataFrame(
        [(31, 5, "Harbour Herons", None), (31, 2, None, 1974), (31, 9, "Herons", 1980), (44, 1, "Moor Owls", None)],
        "club int, position int, title string, founded int",
    )
    vertices = build_vertices(
        first_per_key(clubs, ["club"], ["position"]), F.col("club"), "club",
        {"title": F.col("title"), "founded": as_text("founded")},
    )
    assert {(r.identifier, r.type, tuple(sorted(r.properties.items()))) for r in vertices.collect()} == {
        (31, "club", (("founded", "1974"), ("title", None))), (44, "club", (("founded", None), ("title", "Moor Owls"))),
    }


def test_best_per_key_prefers_largest_and_null_lowest(spark):
    df = spark.createDataFrame([("a", 1, None, 9), ("a", 1, 3.0, 1), ("a", 1, 3.0, 2), ("b", 2, None, 5)],
                               "k string, s int, pts double, gp int")
    got = {(r.k, r.s): (r.pts, r.gp) for r in best_per_key(df, ["k", "s"], ["pts", "gp"]).collect()}
    assert got == {("a", 1): (3.0, 2), ("b", 2): (None, 5)}


def test_cooccurrence_edges_against_all_pairs(spark):
    rows = [(1, "t1", 10, 5.0), (1, "t1", 11, None), (1, "t2", 12, 7.0), (2, "t1", 10, 1.0), (2, None, 11, 2.0),
            (3, "t3", 13, 4.0)]  # game 3 has one player and yields no pair
    df = spark.createDataFrame(rows, "game_id int, team string, player_id int, pts double")
    got = {(r.subject_id, r.object_id, r.edge_type): (r.num_games, r.subject_points, r.object_points)
           for r in cooccurrence_edges(df, "game_id", "player_id", "team", "pts").collect()}
    want = {}
    for g, ta, a, pa in rows:
        for h, tb, b, pb in rows:
            if g == h and a > b:
                et = "shares_team" if ta is not None and ta == tb else "plays_against"
                n, sa, sb = want.get((a, b, et), (0, 0.0, 0.0))
                want[(a, b, et)] = (n + 1, sa + (pa or 0.0), sb + (pb or 0.0))
    assert got == want


def _all_pairs(rows):
    want = {}
    for g, ta, a, pa in rows:
        for h, tb, b, pb in rows:
            if g == h and a > b:
                et = "shares_team" if ta is not None and ta == tb else "plays_against"
                games, n, sa, sb = want.get((a, b, et), (set(), 0, 0.0, 0.0))
                want[(a, b, et)] = (games | {g}, n + 1, sa + (pa or 0.0), sb + (pb or 0.0))
    return {k: (len(v[0]), v[2], v[3]) for k, v in want.items()}


def test_pairs_are_formed_in_as_many_tasks_as_their_number_needs(spark, monkeypatch):
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 100)
    rows = [(game, player, player % 2, 1.0) for game in range(200) for player in range(20)]
    edges = cooccurrence_edges(spark.createDataFrame(rows, "game_id long, player_id long, team long, pts double"),
                               "game_id", "player_id", "team", "pts")
    plan = edges._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(a_game_id#\d+L, a_salt#\d+, (\d+)\)", plan)]
    assert dealt and min(dealt) >= 200 * 190 // 100
    assert edges.count() == 190
    assert {r.num_games for r in edges.collect()} == {200}


def test_cooccurrence_edges_split_a_hot_event(spark):
    # Game 7 holds most rows (a hot key); a threshold of 3 members splits it into salt groups.
    rows = [(7, "t1" if i % 2 else "t2", 100 + i, float(i)) for i in range(23)]
    rows += [(7, None, 200, None), (7, "t1", 101, 4.0), (8, "t1", 100, 1.0), (8, "t1", 101, 2.0), (9, "t3", 5, 1.0)]
    df = spark.createDataFrame(rows, "game_id int, team string, player_id int, pts double")
    for threshold in (3, 5_000):
        got = {(r.subject_id, r.object_id, r.edge_type): (r.num_games, r.subject_points, r.object_points)
               for r in cooccurrence_edges(df, "game_id", "player_id", "team", "pts", hot_members=threshold).collect()}
        assert got == _all_pairs(rows)


def _brute_streaks(rows, n):
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])):
        by_key.setdefault(k, []).append(v)
    streak, stretch = {}, {}
    for k, vals in by_key.items():
        best = run = 0
        for v in vals:
            run = run + 1 if v is not None and v > 10 else 0
            best = max(best, run)
        streak[k] = best
        wins = [1 if v is not None and v > 10 else 0 for v in vals]
        stretch[k] = max(sum(wins[max(0, i - n + 1): i + 1]) for i in range(len(wins)))
    return streak, stretch


def test_top_k_ties_and_top_per_group(spark):
    df = spark.createDataFrame([("m1", "b"), ("m2", "a"), ("m3", "c"), ("m4", "c"), ("m5", None)], "match_id string, mapid string")
    top = [(r["rank"], r.mapid, r.total_matches) for r in top_by_count(df, "mapid", "match_id", 2).collect()]
    assert top == [(1, "c", 2), (2, "a", 1)]
    aw = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, "z"), (2, "y")], "medal_id int, mapid string")
    got = {r.medal_id: (r.mapid, r.n) for r in top_per_group(aw, "medal_id", "mapid").collect()}
    assert got == {1: ("b", 2), 2: ("y", 1)}


def test_breakdown_shares(spark):
    df = spark.createDataFrame([("m1", True, "x"), ("m2", False, None), ("m3", True, "x")],
                               "match_id string, team boolean, mapid string")
    out = breakdown(df, {"team": (F.col("team"), None), "map": (F.col("mapid"), F.col("team"))}, "match_id")
    got = sorted((r.sheet, r.value, r.matches, round(r.share, 6)) for r in out.collect())
    assert got == sorted([("team", "true", 2, round(2 / 3, 6)), ("team", "false", 1, round(1 / 3, 6)), ("map", "x", 2, 1.0)])


def test_adjacency(spark):
    ev = spark.createDataFrame([(1, 7, "b"), (1, 7, "a"), (1, 7, None), (1, 8, "a"), (2, 7, "a"), (None, 7, "a")],
                               "user_id int, device_id int, host string")
    pairs = pair_activity(ev, "user_id", "device_id", "host")
    got = {(r.user_id, r.device_id): (r.event_count, r.hosts) for r in pairs.collect()}
    assert got == {(1, 7): (3, ["a", "b"]), (1, 8): (1, ["a"]), (2, 7): (1, ["a"])}
    users = {r.user_id: (r.n_members, r.total, r.largest) for r in adjacency_rollup(pairs, "user_id", "device_id").collect()}
    assert users == {1: (2, 4, 3), 2: (1, 1, 1)}


def test_normalize_names_and_clash(spark):
    df = spark.createDataFrame([(1, 2)], "`Player Name` int, season int")
    assert normalize_names(df).columns == ["player_name", "season"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`A b` int, a_b int"))


def test_impute_median(spark):
    df = spark.createDataFrame([(1.0, None, None), (2.0, 5.0, None), (None, float("nan"), None), (4.0, 7.0, None)],
                               "a float, b float, c float")
    got = [tuple(r) for r in impute(df, ["a", "b", "c"]).collect()]
    assert got == [(1.0, 6.0, None), (2.0, 5.0, None), (2.0, 6.0, None), (4.0, 7.0, None)]


@pytest.mark.parametrize("bins", [2, 7, 512])
def test_exact_medians_match_percentile(spark, bins):
    import random

    from loomkit.operators.cleaning import exact_medians

    rnd = random.Random(bins)
    rows = [(rnd.choice([0.5, 0.5, 0.5, 1e-9, 3.25]) if i % 2 else rnd.uniform(-1e6, 1e6),
             None if i % 5 == 0 else float(i % 7), float("nan") if i % 3 else -2.0, None) for i in range(301)]
    rows.append((7.0, 1.0, 4.0, None))  # an even count for the second and third columns
    rows = [r + ((float("-inf") if i % 4 == 0 else float("inf") if i % 4 == 1 else float(i)),) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    cols = ["a", "b", "c", "d", "e"]
    want = df.agg(*[F.percentile(F.when(~F.isnan(c), F.col(c)), F.lit(0.5)).alias(c) for c in cols]).first().asDict()
    assert exact_medians(df, cols, bins=bins) == want


def test_validate_counts(spark):
    df = spark.createDataFrame([("a", 1, "6-7", "2001"), ("a", 1, "6-7", "2001"), ("a", 1, "67", "Undrafted"),
                                (None, 2, None, "undrafted")], "n string, s int, h string, d string")
    out = {(r.check, r.column): r.violations for r in validate(
        df, not_null=["n"], unique=[["n", "s"]], patterns={"h": r"^[0-9]-[0-9]{1,2}$", "d": r"^([0-9]{4}|Undrafted)$"}).collect()}
    assert out == {("not_null", "n"): 1, ("unique", "n,s"): 2, ("format", "h"): 1, ("format", "d"): 1}


@pytest.mark.parametrize("values", [[math.inf] * 3 + [1.0], [-math.inf, 5.0, 5.0], [-math.inf, math.inf, 1e308, -1e308, 5e-324], [math.inf], [0.0, 5e-324] * 9])
def test_medians_with_infinities_and_extreme_values(spark, values):
    from loomkit.operators.cleaning import exact_medians

    df = spark.createDataFrame([(v,) for v in values + [math.nan, None]], "v double")
    want = df.where("v is not null and not isnan(v)").selectExpr("percentile(v, 0.5)").first()[0]
    assert exact_medians(df, ["v"], bins=2) == {"v": want}


def test_period_spine(spark):
    import datetime as dt

    from loomkit.sources.layout import period_spine

    assert [r.period for r in period_spine(spark, 3, 5).collect()] == [3, 4, 5]
    assert period_spine(spark, 5, 3).count() == 0
    days = [r.period for r in period_spine(spark, dt.date(2023, 1, 30), dt.date(2023, 2, 1)).collect()]
    assert days == [dt.date(2023, 1, 30), dt.date(2023, 1, 31), dt.date(2023, 2, 1)]


def test_star_join_and_top_with_filter(spark):
    from loomkit.operators.reports import star_join

    facts = spark.createDataFrame([(1, 10), (2, 20), (3, 10)], "m int, mapid int")
    maps = spark.createDataFrame([(10, "x"), (20, "y")], "mapid int, name string")
    joined = star_join(facts, [(maps, "mapid")])
    assert sorted((r.m, r.name) for r in joined.collect()) == [(1, "x"), (2, "y"), (3, "x")]
    top = top_by_count(joined, "name", "m", 1, where=F.col("m") > 1)
    assert [(r.name, r.total_matches) for r in top.collect()] == [("x", 1)]
