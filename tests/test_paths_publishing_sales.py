"""Steps between pages, audited publishing, restated counts and stored profits, on rows made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loomkit.operators.sessions import session_steps
from loomkit.plans import publishing, sales

START = dt.datetime(2023, 1, 1, tzinfo=dt.UTC)


def plain_steps(rows, gap):
    visits = defaultdict(list)
    for key, at, page in rows:
        if at is not None and page is not None:
            visits[key].append((at, page))
    steps = Counter()
    for visit in visits.values():
        last = None
        for at, page in sorted(visit):
            if last and (at - last[0]).total_seconds() <= gap:
                steps[last[1], page] += 1
            else:
                steps[None, page] += 1
                if last:
                    steps[last[1], None] += 1
            last = (at, page)
        steps[last[1], None] += 1
    return steps


@pytest.mark.parametrize("seed", range(3))
def test_steps_equal_a_walk_over_each_key(spark, seed):
    draw = random.Random(seed)
    # One key holds most rows; many rows share a time, and many gaps are exactly 300 seconds.
    keys = [None, "a", *["busy"] * 6]
    rows = [(draw.choice(keys), START + dt.timedelta(seconds=100 * draw.randrange(900)), draw.choice("abcé")) for _ in range(400)]
    rows += [("a", None, "b"), ("a", START, None), ("once", START, "a")]
    steps = session_steps(spark.createDataFrame(rows, "k string, at timestamp, page string"), ["k"], "at", "page")
    assert Counter((r.item, r.next_item) for r in steps.collect()) == plain_steps(rows, 300)


def test_no_rows_give_no_steps(spark):
    assert session_steps(spark.createDataFrame([], "k string, at timestamp, page string"), ["k"], "at", "page").isEmpty()


def day_of_hits(day, count, url="/"):
    at = None if day is None else START + dt.timedelta(days=day)
    return [(url, None, 1, 1, "site", at)] * count


def hit_log(spark, rows):
    frame = spark.createDataFrame(rows, publishing.WEB_EVENTS_SCHEMA)
    return frame.withColumn("event_date", publishing.utc_day(F.col("event_time")))


def test_each_day_lies_whole_in_one_table_and_reruns_change_nothing(spark, tmp_path):
    tables = {"published": "audited_hits", "held": "held_hits"}
    first = day_of_hits(0, 10) + day_of_hits(1, 30) + day_of_hits(None, 2)
    later = day_of_hits(3, 20) + day_of_hits(4, 12) + day_of_hits(4, 1, url=None) + day_of_hits(5, 11)
    publishing.publish_days(hit_log(spark, first), str(tmp_path), tables).collect()
    files = {p: p.stat().st_mtime_ns for p in tmp_path.glob("staged/**/*.parquet")}
    # The catalog forgets its tables, as it does between local sessions.
    for table in tables.values():
        spark.sql(f"DROP TABLE {table}")
    for _ in range(2):
        verdicts = publishing.publish_days(hit_log(spark, first + later), str(tmp_path), tables).collect()
        got = {(r.event_date and (r.event_date - START.date()).days): (r.hits, r.reason) for r in verdicts}
        assert len(verdicts) == len(got)
        assert got == {
            None: (2, "no_date"), 0: (10, None), 1: (30, "volume"), 2: (0, "empty"), 3: (20, None),
            4: (13, "incomplete"), 5: (11, None),
        }
        stored = {s: Counter(r.event_date for r in spark.table(t).collect()) for s, t in tables.items()}
        days = [START.date() + dt.timedelta(days=i) for i in range(6)]
        assert stored["published"] == {days[0]: 10, days[3]: 20, days[5]: 11}
        assert stored["held"] == {None: 2, days[1]: 30, days[4]: 13}
    assert {p: p.stat().st_mtime_ns for p in files} == files


def test_an_empty_log_publishes_nothing(spark, tmp_path):
    tables = {"published": "no_hits", "held": "no_held_hits"}
    assert publishing.publish_days(hit_log(spark, []), str(tmp_path), tables).isEmpty()
    assert spark.table("no_hits").isEmpty()


def message(offset, arrived, happened, host="site"):
    value = json.dumps({"host": host, "event_time": (START + dt.timedelta(days=happened)).strftime("%Y-%m-%dT%H:%M:%S.000Z")})
    return ("hits", 0, offset, START + dt.timedelta(days=arrived), value)


def test_profits_of_customers_add_up_to_each_month(spark, tmp_path, odd_dir):
    report = {r.month: r for r in sales.monthly_profit_report(spark, odd_dir, str(tmp_path)).collect()}
    stored = spark.read.schema(sales.CUSTOMER_PROFITS).parquet(f"{tmp_path}/customer_profits").collect()
    assert len({(r.o_custkey, r.month) for r in stored}) == len(stored)
    sums = defaultdict(float)
    for r in stored:
        sums[r.month] += r.profit
    assert {m: r.profit for m, r in report.items()} == pytest.approx(sums)


def test_sales_that_cannot_be_priced_are_counted_apart(spark):
    nan, inf = float("nan"), float("inf")
    lines = [(1, 7, 2.0, 100.0, 0.1), (1, 8, 2.0, 100.0, 0.1), (1, None, 2.0, 100.0, 0.1), (2, 7, nan, 1.0, 0.0), (3, 7, 1.0, -inf, 0.0), (4, 7, 1.0, 5.0, None), (9, 7, 1.0, 5.0, 0.0)]
    frames = (
        spark.createDataFrame(lines, "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double, l_discount double"),
        spark.createDataFrame([(7, 10.0), (6, 1.0)], "p_partkey long, p_retailprice double"),
        spark.createDataFrame([(k, 5, START) for k in (1, 2, 3, 4)], "o_orderkey long, o_custkey long, o_orderdate timestamp"),
    )
    got = {tuple(r) for r in sales.customer_profits(*frames).select("o_custkey", "month", "orders", "revenue", "cost", "unpriced_sales").collect()}
    assert got == {(5, START.date(), 1, 90.0, 10.0, 5), (None, None, 1, 5.0, 5.0, 0)}
