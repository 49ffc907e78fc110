"""Season jobs for the player dimension: cumulative snapshots, type-2 history and state changes.

Input is ``player_seasons``, one row per player and season with box-score
averages.  Exact repeats count once; where a player and season still have
several rows, the one with the largest ``pts`` (then ``gp``, ``reb``, ``ast``,
NULL lowest) is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.tiers import PLAYER_SCORING_TIERS
from loomkit.operators.common import best_per_key, drop_duplicate_rows
from loomkit.operators.dimensions import (
    backfill_cumulative,
    cumulate_step,
    first_last_ratio,
    scd2_backfill,
    scd2_increment,
    state_changes,
    unnest_history,
)
from loomkit.plans.base import Job, max_value, min_value
from loomkit.sources.layout import (
    last_partition,
    read_bucketed_partition,
    read_day,
    write_bucketed_partition,
    write_one_partition,
    write_partitioned,
)

KEY = "player_name"
FIELDS = ("gp", "pts", "reb", "ast")
BACKFILL_STATIC = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
STEP_STATIC = ("height", "college", "country")
TRACKED = ("scoring_class", "is_active")
SNAPSHOT_COLUMNS = (
    "player_name",
    "current_season",
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
    "seasons",
    "scoring_class",
    "years_since_last_active",
    "is_active",
)
HISTORY_COLUMNS = ("player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season")


def season_rows(raw: DataFrame) -> DataFrame:
    """One row per player and season: repeats once, then the best row by pts, gp, reb, ast."""
    return best_per_key(drop_duplicate_rows(raw), [KEY, "season"], ["pts", "gp", "reb", "ast"])


def snapshots_backfill(rows: DataFrame, raw: DataFrame, last: int) -> DataFrame:
    """All cumulative snapshots up to ``last``; static columns are the largest over all raw rows."""
    snaps = backfill_cumulative(rows, KEY, "season", last, FIELDS, "pts", PLAYER_SCORING_TIERS)
    statics = raw.groupBy(KEY).agg(*[F.max(c).alias(c) for c in BACKFILL_STATIC])
    return snaps.join(statics, KEY, "left").select(*SNAPSHOT_COLUMNS)


def history_backfill(snaps: DataFrame, current: int) -> DataFrame:
    runs = scd2_backfill(snaps.filter(F.col("current_season") <= current), [KEY], "current_season", TRACKED)
    return runs.withColumn("current_season", F.lit(current).cast("int")).select(*HISTORY_COLUMNS)


def _inputs(job: Job):
    raw = job.read("player_seasons")
    rows = season_rows(raw)
    return raw, rows


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yearly player snapshot in one pass, written partitioned by ``current_season``."""
    job = Job(spark, data_dir, "players_cumulative_backfill")
    raw, rows = _inputs(job)
    last = max_value(raw, "season")
    out = job.path("players")
    write_partitioned(snapshots_backfill(rows, raw, last), out, ["current_season"])
    return spark.read.parquet(out).select(*SNAPSHOT_COLUMNS)


STEP_COLUMNS = (
    "player_name",
    "current_season",
    "height",
    "college",
    "country",
    "seasons",
    "scoring_class",
    "years_since_last_active",
    "is_active",
)


def run_cumulative_steps(
    job: Job, rows: DataFrame, first: int, last: int, table: str, bucketed_state: bool = False
) -> None:
    """Advance the stored snapshot table one season at a time from ``first`` to ``last``.

    The season rows are staged once, partitioned by season, so each step reads
    only its own season.  Each step reads the stored previous snapshot and
    replaces only its own partition: a rerun of a season gives the same
    rows.  With ``bucketed_state=True`` snapshots are stored bucketed on the
    player, so a step's merge reads the previous snapshot in place and shuffles
    only the season's rows.  Where ``table`` already holds seasons, the last of
    them is written again, since its run may have been stopped, and those before
    it stay as they are.
    """
    spark = job.spark
    stage = job.path("season_rows")
    write_partitioned(rows, stage, ["season"])
    staged = spark.read.parquet(stage)
    rows_schema = staged.schema
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prev = None
    stored = last_partition(spark, table, "current_season")
    begin = first if stored is None else max(first, min(stored, last))
    for season in range(begin, last + 1):
        if season > first and bucketed_state:
            prev = read_bucketed_partition(spark, table, "current_season", season - 1, [KEY], buckets)
        elif season > first:
            prev = read_day(spark, table, "current_season", season - 1)
        cur = read_day(spark, stage, "season", season, rows_schema)
        if cur is None:
            cur = spark.createDataFrame([], rows_schema)
        step = cumulate_step(
            prev, cur, KEY, "season", season, FIELDS, "pts", PLAYER_SCORING_TIERS, static=STEP_STATIC
        )
        if bucketed_state:
            write_bucketed_partition(step.select(*STEP_COLUMNS), table, "current_season", season, [KEY], buckets)
        else:
            write_one_partition(step.select(*STEP_COLUMNS), table, "current_season", season)


def players_cumulative_incremental(
    spark: SparkSession,
    data_dir: str,
    bucketed_state: bool = False,
    state_dir: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """All snapshots up to season ``through``, each step merging the stored previous snapshot.

    With the ``state_dir`` of an earlier run, the job goes on from the last season stored there.
    """
    job = Job(spark, data_dir, "players_cumulative_incremental", state_dir)
    raw, rows = _inputs(job)
    first, last = min_value(raw, "season"), max_value(raw, "season") if through is None else through
    table = job.path("players")
    run_cumulative_steps(job, rows, first, last, table, bucketed_state)
    return spark.read.parquet(table).where(F.col("current_season") <= last).select(*STEP_COLUMNS)


def _snapshot_at(rows: DataFrame, raw: DataFrame, season: int) -> DataFrame:
    snaps = backfill_cumulative(rows, KEY, "season", season, FIELDS, "pts", PLAYER_SCORING_TIERS)
    return snaps.filter(F.col("current_season") == season)


def player_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot turned back into one row per player and season played."""
    job = Job(spark, data_dir, "player_history_unnest")
    raw, rows = _inputs(job)
    last = max_value(raw, "season")
    snap = _snapshot_at(rows, raw, last)
    return unnest_history(snap, [KEY], "seasons").select(KEY, "season", *FIELDS)


def player_improvement_ratio(spark: SparkSession, data_dir: str, season: int = 1998) -> DataFrame:
    """Newest season's points over first season's points for every player of snapshot ``season``."""
    job = Job(spark, data_dir, "player_improvement_ratio")
    raw, rows = _inputs(job)
    snap = _snapshot_at(rows, raw, season)
    return snap.select(KEY, first_last_ratio(snap, "seasons", "pts").alias("ratio_most_recent_to_first"))


def players_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of scoring class and activity over all seasons, written as a table."""
    job = Job(spark, data_dir, "players_scd_backfill")
    raw, rows = _inputs(job)
    last = max_value(raw, "season")
    snaps = backfill_cumulative(rows, KEY, "season", last, FIELDS, "pts", PLAYER_SCORING_TIERS)
    out = job.path("players_scd")
    history_backfill(snaps, last).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _store_state_before(job: Job, season: int, table: str, history: str) -> None:
    """Store the snapshot and the history as of ``season - 1``, built in one pass from all older facts."""
    rows = season_rows(job.read("player_seasons").where(F.col("season") < season))
    snaps = backfill_cumulative(rows, KEY, "season", season - 1, FIELDS, "pts", PLAYER_SCORING_TIERS)
    last = snaps.where(F.col("current_season") == season - 1).drop(*STEP_STATIC)
    write_one_partition(
        last.join(cumulate_static_first(rows, season - 1), KEY, "left").select(*STEP_COLUMNS),
        table, "current_season", season - 1,
    )
    history_backfill(snaps, season - 1).write.mode("overwrite").parquet(f"{history}/version={season - 1}")


def advance_season(job: Job, season: int | None) -> DataFrame:
    """Add one season to the stored snapshots and to the type-2 history, and return the new history.

    Only that season's facts are read, beside the snapshot and the history that
    the run of the season before has stored.  Where nothing is stored, both are
    built from the older facts first.
    """
    spark = job.spark
    if season is None:
        season = max_value(job.read("player_seasons"), "season")
    table, history = job.path("players"), job.path("players_scd")
    if (
        read_day(spark, table, "current_season", season - 1) is None
        or read_day(spark, history, "version", season - 1) is None
    ):
        _store_state_before(job, season, table, history)
    rows = season_rows(job.read("player_seasons").where(F.col("season") == season))
    step = cumulate_step(
        read_day(spark, table, "current_season", season - 1), rows, KEY, "season", season, FIELDS, "pts",
        PLAYER_SCORING_TIERS, static=STEP_STATIC,
    )
    write_one_partition(step.select(*STEP_COLUMNS), table, "current_season", season)
    snapshot = read_day(spark, table, "current_season", season)
    before = read_day(spark, history, "version", season - 1).drop("version")
    new = scd2_increment(before, snapshot, [KEY], "current_season", season, TRACKED)
    new = new.withColumn("current_season", F.lit(season).cast("int")).select(*HISTORY_COLUMNS)
    new.write.mode("overwrite").parquet(f"{history}/version={season}")
    return read_day(spark, history, "version", season).drop("version")


def players_scd_increment(
    spark: SparkSession, data_dir: str, season: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Advance the stored history by one season, by default the newest, and write it as a new version.

    Pass the same ``state_dir`` every season to start from what the last run stored.
    """
    return advance_season(Job(spark, data_dir, "players_scd_increment", state_dir), season)


def player_season_refresh(
    spark: SparkSession, data_dir: str, season: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Season job: write the season's snapshot from the stored previous one, then advance the history."""
    return advance_season(Job(spark, data_dir, "player_season_refresh", state_dir), season)


def cumulate_static_first(rows: DataFrame, through: int) -> DataFrame:
    """Static columns as the step form keeps them: earliest non-NULL value up to ``through``."""
    r = rows.filter(F.col("season") <= through)
    return r.groupBy(KEY).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("season"))).alias(c) for c in STEP_STATIC]
    )


def player_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retired, continued, returned or stayed retired, per player and season."""
    job = Job(spark, data_dir, "player_state_changes")
    raw, rows = _inputs(job)
    last = max_value(raw, "season")
    snaps = backfill_cumulative(rows, KEY, "season", last, FIELDS, "pts", PLAYER_SCORING_TIERS)
    out = state_changes(snaps, [KEY], "current_season").withColumnRenamed("current_season", "season")
    return out.select(KEY, F.col("season").cast("int"), "player_state")


def scoring_class_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game by season and by the scoring class that the player had in that season.

    Box scores are added up per player and season first, so the lookup in the
    type-2 history meets one row for each of them.  Rows of players without a
    class in that season count under NULL.
    """
    job = Job(spark, data_dir, "scoring_class_performance")
    raw, rows = _inputs(job)
    last = max_value(raw, "season")
    snaps = backfill_cumulative(rows, KEY, "season", last or 0, FIELDS, "pts", PLAYER_SCORING_TIERS)
    history = history_backfill(snaps, last or 0).select(
        F.col(KEY).alias("name"), "scoring_class", "start_season", "end_season"
    )
    seasons = job.read("games").select("game_id", "season").where("season is not null").distinct()
    scores = drop_duplicate_rows(job.read("game_details")).where("pts is not null").select("game_id", KEY, "pts")
    played = (
        scores.join(seasons, "game_id")
        .groupBy("season", KEY)
        .agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("pts").cast("double")).alias("points"))
    )
    covered = (F.col(KEY) == F.col("name")) & F.col("season").between(F.col("start_season"), F.col("end_season"))
    return (
        played.join(history, covered, "left")
        .groupBy("season", "scoring_class")
        .agg(
            F.count(KEY).alias("players"),
            F.sum("games").alias("player_games"),
            (F.sum("points") / F.sum("games")).alias("avg_points"),
        )
    )
