"""Physical plans: bucketed joins without exchanges, no Python evaluation, pushed-down scans."""

import os

from loomkit.plans import matches
from loomkit.plans.base import Job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_star_join_has_no_exchange(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    job = Job(spark, data_dir, "plan_test")
    facts = matches.star_rows(job)
    assert facts.count() > 0
    # the join itself was planned while writing; replan it under the same settings and inspect it
    from pyspark.sql import functions as F

    tag = job.run_dir.rstrip("/").rsplit("/", 1)[-1][:12]
    m = spark.table(f"loomkit_medals_{tag}")
    d = spark.table(f"loomkit_details_{tag}")
    x = spark.table(f"loomkit_matches_{tag}")
    joined = m.join(d, ["match_id", "player_gamertag"]).join(x, "match_id").select("match_id", F.col("count"))
    plan = matches._with_session_conf(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"},
        lambda: _plan(joined),
    )
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_daily_step_reads_bucketed_state_without_exchange(spark):
    import datetime as dt

    from loomkit.operators.growth import growth_step
    from loomkit.sources.layout import read_bucketed_partition, write_bucketed_partition

    job = Job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "plan_state_test")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    day0, day1 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    active = spark.createDataFrame([(1, day0), (2, day0), (2, day1), (3, day1)], "user_id bigint, event_date date")
    table = job.path("states")
    first = growth_step(None, active.filter(active.event_date == day0), "user_id")
    write_bucketed_partition(first, table, "date", day0, ["user_id"], buckets)
    prev = read_bucketed_partition(spark, table, "date", day0, ["user_id"], buckets)
    step = growth_step(prev, active.filter(active.event_date == day1), "user_id")
    assert step.count() == 3
    # one exchange, for the day's users; the stored state is read in place
    executed = _plan(step)
    assert executed.count("Exchange hashpartitioning") == 1, executed
    assert "SortMergeJoin" in executed
