"""Stepwise jobs give the same rows whether their stored state is bucketed on the key or not."""

import os

from compare import assert_same_rows, duck, duck_rows, spark_rows
from loomkit.plans import players
from loomkit.plans.reference_sql import reference_sql
from loomkit.sources.layout import layout_report


def _odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_player_snapshots_with_bucketed_state_match_sql(spark):
    df = players.players_cumulative_incremental(spark, _odd(), bucketed_state=True)
    want = duck_rows(duck(_odd()), reference_sql("players_cumulative_incremental"), df.columns)
    assert_same_rows(spark_rows(df), want, "players_cumulative_incremental bucketed")


def test_layout_report_adds_up_the_stored_files(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS part")
    tables = {"plain": str(tmp_path / "plain"), "by_part": str(tmp_path / "by_part")}
    rows.repartition(4).write.parquet(tables["plain"])
    rows.repartition(1).write.partitionBy("part").parquet(tables["by_part"])
    files = {name: [f.stat().st_size for f in (tmp_path / name).rglob("*.parquet")] for name in tables}
    got = {r.layout: (r.total_bytes, r.num_files) for r in layout_report(spark, tables).collect()}
    assert got == {name: (sum(sizes), len(sizes)) for name, sizes in files.items()}
    assert [got["plain"][1], got["by_part"][1]] == [4, 3]
