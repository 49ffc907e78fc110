"""Stopped runs go on from their stored state, and one day's work reads one day."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.testing import assertDataFrameEqual

from loomkit.plans import actors, players


def _files(table: Path) -> dict[str, set[str]]:
    return {part.name: {f.name for f in part.glob("*.parquet")} for part in table.glob("*=*")}


def test_seasons_go_on_after_the_last_stored_one(spark, odd_dir, tmp_path):
    whole = players.players_cumulative_incremental(spark, odd_dir)
    first = whole.agg({"current_season": "min"}).first()[0]
    state = str(tmp_path)
    players.players_cumulative_incremental(spark, odd_dir, state_dir=state, through=first + 2)
    before = _files(tmp_path / "players")
    assert len(before) == 3
    resumed = players.players_cumulative_incremental(spark, odd_dir, state_dir=state)
    after = _files(tmp_path / "players")
    for season in (first, first + 1):
        assert after[f"current_season={season}"] == before[f"current_season={season}"]
    assertDataFrameEqual(resumed, whole)


@pytest.mark.parametrize(
    "job, table, period", [(players.players_scd_increment, "player_seasons", "season"), (actors.actors_history_scd_increment, "actor_films", "year")]
)
def test_history_advances_from_its_stored_version_and_new_facts_alone(spark, odd_dir, tmp_path, job, table, period):
    facts = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    last = facts.agg({period: "max"}).first()[0]
    state = str(tmp_path / "state")
    for step in (last - 2, last - 1):
        job(spark, odd_dir, step, state_dir=state)
    facts.where(f"{period} = {last}").write.parquet(str(tmp_path / "new" / f"{table}.parquet"))
    assertDataFrameEqual(job(spark, str(tmp_path / "new"), state_dir=state), job(spark, odd_dir))
