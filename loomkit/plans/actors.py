"""Yearly jobs for the actor dimension: cumulative film snapshots and type-2 history.

Input is ``actor_films``, one row per actor and film.  A snapshot row per actor
and year carries every film so far, a quality class from the mean rating of
the newest year with films, and whether the actor made films that year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.tiers import ACTOR_QUALITY_TIERS, classify_tier
from loomkit.operators.common import merge_outer
from loomkit.operators.dimensions import scd2_backfill, scd2_increment
from loomkit.operators.graph import distances
from loomkit.plans.base import Job, max_value, min_value
from loomkit.sources.layout import open_table, put_partition, read_day, write_one_partition, write_partitioned

SNAPSHOT_COLUMNS = ("actorid", "current_year", "actor", "films", "quality_class", "is_active")
HISTORY_COLUMNS = ("actorid", "actor", "quality_class", "is_active", "start_date", "end_date", "is_current")
TRACKED = ("quality_class", "is_active")


def actor_snapshots(films: DataFrame, last: int) -> DataFrame:
    """One snapshot per actor and year, from the actor's first film year to ``last``, in one pass.

    Films are first reduced per actor and year (sorted film list, mean rating,
    largest name), then each actor's few yearly entries are collected once and
    every snapshot is cut from them with array functions.
    """
    per_year = films.filter(F.col("year") <= last).groupBy("actorid", "year").agg(
        F.sort_array(F.collect_list(F.struct("filmid", "film", "votes", "rating"))).alias("fl"),
        F.avg("rating").alias("avg_rating"),
        F.max("actor").alias("name"),
    )
    per_actor = per_year.groupBy("actorid").agg(
        F.sort_array(F.collect_list(F.struct("year", "fl", "avg_rating", "name"))).alias("years"),
        F.min("year").alias("first_year"),
    )
    snap = per_actor.withColumn("current_year", F.explode(F.sequence("first_year", F.lit(last))))
    upto = F.filter("years", lambda y: y["year"] <= F.col("current_year"))
    snap = snap.withColumn("upto", upto)
    newest = F.element_at("upto", -1)

    def film_entries(y: Column) -> Column:
        return F.transform(
            y["fl"],
            lambda f: F.struct(
                y["year"].alias("year"), f["film"].alias("film"), f["votes"].alias("votes"),
                f["rating"].alias("rating"), f["filmid"].alias("filmid"),
            ),
        )

    return snap.select(
        "actorid",
        F.col("current_year").cast("int").alias("current_year"),
        newest["name"].alias("actor"),
        F.flatten(F.transform("upto", film_entries)).alias("films"),
        classify_tier(newest["avg_rating"], ACTOR_QUALITY_TIERS).alias("quality_class"),
        (newest["year"] == F.col("current_year")).alias("is_active"),
    )


def actor_year_step(prev: DataFrame | None, films: DataFrame, year: int) -> DataFrame:
    """Advance the actor snapshots by one year from the stored snapshot of the year before.

    All of the year's films are appended (sorted by film id) and the class is
    recomputed from their mean rating; an actor without films that year keeps
    films, class and name and becomes inactive.  The new name wins.
    """
    today = films.filter(F.col("year") == year).groupBy("actorid").agg(
        F.sort_array(F.collect_list(F.struct("filmid", "film", "votes", "rating"))).alias("fl"),
        F.avg("rating").alias("avg_rating"),
        F.max("actor").alias("name"),
    )
    new_films = F.transform(
        "c_fl",
        lambda f: F.struct(
            F.lit(year).cast("int").alias("year"), f["film"].alias("film"), f["votes"].alias("votes"),
            f["rating"].alias("rating"), f["filmid"].alias("filmid"),
        ),
    )
    if prev is None:
        prev = today.limit(0).select(
            "actorid", F.col("name").alias("actor"),
            F.array().cast("array<struct<year:int,film:string,votes:int,rating:float,filmid:string>>").alias("films"),
            F.lit(None).cast("string").alias("quality_class"),
        )
    m = merge_outer(prev.select("actorid", "actor", "films", "quality_class"), today, ["actorid"])
    active = F.col("c_fl").isNotNull()
    past = F.coalesce(F.col("p_films"), F.array().cast("array<struct<year:int,film:string,votes:int,rating:float,filmid:string>>"))
    return m.select(
        "actorid",
        F.lit(year).cast("int").alias("current_year"),
        F.when(active, F.col("c_name")).otherwise(F.col("p_actor")).alias("actor"),
        F.when(active, F.concat(past, new_films)).otherwise(F.col("p_films")).alias("films"),
        F.when(active, classify_tier(F.col("c_avg_rating"), ACTOR_QUALITY_TIERS)).otherwise(F.col("p_quality_class")).alias("quality_class"),
        active.alias("is_active"),
    )


def actor_history(snaps: DataFrame, through: int) -> DataFrame:
    """Runs of equal (quality_class, is_active) per actor over snapshots up to ``through``."""
    runs = scd2_backfill(
        snaps.filter(F.col("current_year") <= through), ["actorid"], "current_year", TRACKED,
        at_end=["actor"], start="start_date", end="end_date",
    )
    return runs.withColumn("is_current", F.col("end_date") == F.lit(through)).select(*HISTORY_COLUMNS)


def actors_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly actor snapshots, written one partition per ``current_year``."""
    job = Job(spark, data_dir, "actors_cumulative")
    films = job.read("actor_films")
    last = max_value(films, "year")
    out = job.path("actors")
    write_partitioned(actor_snapshots(films, last), out, ["current_year"])
    return spark.read.parquet(out).select(*SNAPSHOT_COLUMNS)


def actors_history_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of quality class and activity over all years, in one pass."""
    job = Job(spark, data_dir, "actors_history_scd_backfill")
    films = job.read("actor_films")
    last = max_value(films, "year")
    return actor_history(actor_snapshots(films, last), last)


def actors_history_scd_increment(
    spark: SparkSession, data_dir: str, year: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Advance the stored history by one year, by default the newest, and write it as a new version.

    Only that year's films are read, beside the snapshot and the history that
    the run of the year before has stored in the same ``state_dir``.  Where
    nothing is stored, both are built from the older films first.
    """
    job = Job(spark, data_dir, "actors_history_scd_increment", state_dir)
    films = job.read("actor_films")
    if year is None:
        year = max_value(films, "year")
    table, history = job.path("actors"), job.path("actors_history_scd")
    if (
        read_day(spark, table, "current_year", year - 1) is None
        or read_day(spark, history, "version", year - 1) is None
    ):
        snaps = actor_snapshots(films.where(F.col("year") < year), year - 1)
        write_one_partition(snaps.where(F.col("current_year") == year - 1), table, "current_year", year - 1)
        actor_history(snaps, year - 1).write.mode("overwrite").parquet(f"{history}/version={year - 1}")
    step = actor_year_step(read_day(spark, table, "current_year", year - 1), films, year)
    write_one_partition(step, table, "current_year", year)
    before = read_day(spark, history, "version", year - 1).drop("version")
    new = scd2_increment(
        before, read_day(spark, table, "current_year", year), ["actorid"], "current_year", year, TRACKED,
        at_end=["actor"], start="start_date", end="end_date",
    )
    newest = Window.partitionBy("actorid")
    new = new.withColumn("is_current", F.col("start_date") == F.max("start_date").over(newest))
    new.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{history}/version={year}")
    return read_day(spark, history, "version", year).drop("version")


SNAPSHOT_TYPES = (
    "actorid string, actor string, films array<struct<year:int,film:string,votes:int,rating:float,filmid:string>>, "
    "quality_class string, is_active boolean, current_year int"
)


def append_actor_years(films: DataFrame, table: str, path: str, through: int, run: int) -> None:
    """Add the yearly snapshots after the last complete one, up to ``through``, to the named table.

    Each year is built from the stored year before and that year's films.  A
    year counts as complete once it stands in ``<table>_years``, together with
    the number of the run that wrote it; one that was being written when a run
    stopped is written again in full.
    """
    spark = films.sparkSession
    open_table(spark, table, SNAPSHOT_TYPES, f"{path}/snapshots", "current_year")
    open_table(spark, f"{table}_years", "run int, year int", f"{path}/years", "year")
    last = spark.table(f"{table}_years").agg(F.max("year")).first()[0]
    first = min_value(films, "year")
    if first is None:
        return
    for year in range(first if last is None else last + 1, through + 1):
        before = read_day(spark, f"{path}/snapshots", "current_year", year - 1) if year > first else None
        put_partition(actor_year_step(before, films, year), table, "current_year", year)
        put_partition(spark.range(0, 1, 1, 1).select(F.lit(run).cast("int").alias("run")), f"{table}_years", "year", year)


def resume_actor_snapshots(spark: SparkSession, data_dir: str, stop_after: int = 2000) -> DataFrame:
    """Yearly actor snapshots by two runs, the second of which starts from what the first one stored.

    The first run ends with year ``stop_after``; the second finds the last
    complete year in the stored table and goes on to the newest films.
    ``written_by`` tells which run wrote a row.
    """
    job = Job(spark, data_dir, "resume_actor_snapshots")
    films = job.read("actor_films").where("year is not null")
    last = max_value(films, "year")
    table = f"loomkit_actor_snapshots_{job.run_dir.rsplit('/', 1)[-1][:12]}"
    for run, through in enumerate((min(stop_after, last or stop_after), last or stop_after), 1):
        append_actor_years(films, table, job.run_dir, through, run)
    runs = spark.table(f"{table}_years").select(F.col("year").alias("current_year"), F.col("run").alias("written_by"))
    return spark.table(table).join(runs, "current_year").select(*SNAPSHOT_COLUMNS, "written_by")


def actor_separation(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Fewest shared-film links from ``start``, or the actor with the most films, to every actor."""
    job = Job(spark, data_dir, "actor_separation")
    films = job.read("actor_films").select("actorid", "filmid")
    if start is None:
        most = films.groupBy("actorid").agg(F.countDistinct("filmid").alias("films")).orderBy(F.desc("films"), "actorid")
        start = next((r.actorid for r in most.take(1)), None)
    return distances(films, "actorid", "filmid", start).select("actorid", F.col("distance").cast("int"))
