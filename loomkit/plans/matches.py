"""Match-log jobs: medal awards joined to player statistics and match attributes, top-k reports
and dashboard breakdowns.

``medals_matches_players`` holds exact repeated rows (counted once);
``match_details`` is reduced to one row per match and player, first in file
order; ``matches`` has one row per match.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomkit.functions.dates import utc_day
from loomkit.operators.cleaning import column_profile
from loomkit.operators.common import drop_duplicate_rows, first_per_key
from loomkit.operators.reports import breakdown, top_by_average, top_by_count, top_k, top_per_group
from loomkit.plans.base import Job
from loomkit.sources.layout import layout_report, period_spine, write_bucketed, write_sorted
from loomkit.sources.tables import FILE_COL, ROW_COL, read_csv
from loomkit.workspace import join_path

STAR_COLUMNS = (
    "match_id", "player_gamertag", "medal_id", "medal_count", "player_total_kills", "mapid", "playlist_id",
)
BUCKETS = 16


def awards(job: Job) -> DataFrame:
    return drop_duplicate_rows(job.read("medals_matches_players"))


def player_match_rows(job: Job) -> DataFrame:
    df = job.read("match_details", ordered=True)
    return first_per_key(df, ["match_id", "player_gamertag"], [FILE_COL, ROW_COL]).drop(FILE_COL, ROW_COL)


def match_rows(job: Job) -> DataFrame:
    df = job.read("matches", ordered=True)
    return first_per_key(df, ["match_id"], [FILE_COL, ROW_COL]).drop(FILE_COL, ROW_COL)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal awards with rows equal in every column kept once."""
    return awards(Job(spark, data_dir, "dedupe_rows"))


def _with_session_conf(spark: SparkSession, settings: dict, action):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return action()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def star_rows(job: Job) -> DataFrame:
    """Awards joined to player statistics and match attributes through 16-bucket tables.

    The three deduplicated tables are written bucketed and sorted on
    ``match_id``; the join then reads bucket ``i`` of each table in the same task
    (sort-merge join, no exchange) and the result is stored.  Automatic
    broadcast is switched off while the join runs, and co-partitioning on the
    leading key alone is allowed, so the award-to-player join on
    ``(match_id, player_gamertag)`` also reuses the buckets.
    """
    spark = job.spark
    tag = job.run_dir.rstrip("/").rsplit("/", 1)[-1][:12]
    m = write_bucketed(awards(job), spark, f"loomkit_medals_{tag}", job.path("b_medals"), "match_id", BUCKETS)
    d = write_bucketed(
        player_match_rows(job).select("match_id", "player_gamertag", "player_total_kills"),
        spark, f"loomkit_details_{tag}", job.path("b_details"), "match_id", BUCKETS,
    )
    x = write_bucketed(
        match_rows(job).select("match_id", "mapid", "playlist_id"),
        spark, f"loomkit_matches_{tag}", job.path("b_matches"), "match_id", BUCKETS,
    )
    joined = (
        m.join(d, ["match_id", "player_gamertag"], "inner")
        .join(x, "match_id", "inner")
        .select(
            "match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"),
            "player_total_kills", "mapid", "playlist_id",
        )
    )
    out = job.path("match_facts")
    _with_session_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
            "spark.sql.sources.bucketing.enabled": "true",
        },
        lambda: joined.write.mode("overwrite").parquet(out),
    )
    return spark.read.parquet(out)


def match_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal-grain facts: each award with its player's kills and its match's map and playlist."""
    return star_rows(Job(spark, data_dir, "match_star_join")).select(*STAR_COLUMNS)


def write_sorted_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medal-grain facts written three times, clustered by playlist, by map and by player."""
    job = Job(spark, data_dir, "write_sorted_match_facts")
    facts = star_rows(job)
    for col in ("playlist_id", "mapid", "player_gamertag"):
        write_sorted(facts, job.path(f"sorted_by_{col}"), [col])
    return spark.read.parquet(job.path("sorted_by_playlist_id")).select(*STAR_COLUMNS)


def match_layout_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bytes and files of the medal-grain facts: unclustered, and clustered by playlist,
    map and player (sorted within each file), to compare what clustering buys."""
    job = Job(spark, data_dir, "match_layout_sizes")
    facts = star_rows(job)
    n = max(1, facts.rdd.getNumPartitions())
    facts.repartition(n).write.mode("overwrite").parquet(job.path("unsorted"))
    layouts = {"unsorted": job.path("unsorted")}
    for col in ("playlist_id", "mapid", "player_gamertag"):
        path = job.path(f"sorted_by_{col}")
        write_sorted(facts, path, [col], partitions=n)
        layouts[f"sorted_by_{col}"] = path
    return layout_report(spark, layouts)


def top_players_avg_kills(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with the highest average kills per match."""
    rows = player_match_rows(Job(spark, data_dir, "top_players_avg_kills"))
    return top_by_average(rows, "player_gamertag", "player_total_kills", k, out="avg_kills")


def top_playlists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played playlists, in distinct matches."""
    return top_by_count(Job(spark, data_dir, "top_playlists").read("matches"), "playlist_id", "match_id", k)


def top_maps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played maps, in distinct matches."""
    return top_by_count(Job(spark, data_dir, "top_maps").read("matches"), "mapid", "match_id", k)


def top_map_per_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each medal, the map where it was awarded most often (award rows, not summed counts)."""
    job = Job(spark, data_dir, "top_map_per_medal")
    rows = awards(job).join(match_rows(job).select("match_id", "mapid"), "match_id", "inner").filter(
        F.col("mapid").isNotNull()
    )
    return top_per_group(rows, "medal_id", "mapid", "awards")


def match_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches by team flag, completion flag, map, map among team games and playlist, with shares."""
    job = Job(spark, data_dir, "match_breakdowns")
    m = match_rows(job)
    sheets = {
        "team_game": (F.col("is_team_game"), None),
        "match_over": (F.col("is_match_over"), None),
        "map": (F.col("mapid"), None),
        "team_game_map": (F.col("mapid"), F.col("is_team_game")),
        "playlist": (F.col("playlist_id"), None),
    }
    return breakdown(m, sheets, "match_id")


def killing_spree_maps(spark: SparkSession, data_dir: str, classification: str = "KillingSpree") -> DataFrame:
    """Maps ranked by how often players earned a medal of ``classification`` on them; maps of one name count together."""
    job = Job(spark, data_dir, "killing_spree_maps")
    wanted = job.read("medals").where(F.col("classification") == classification).select("medal_id").distinct()
    played = job.read("matches").select("match_id", "mapid")
    names = job.read("maps").where("name is not null").select("mapid", F.col("name").alias("map_name"))
    # Awards are counted per match before they meet the maps.
    per_match = awards(job).join(wanted, "medal_id", "left_semi").groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_match.join(played, "match_id").join(names, "mapid").groupBy("map_name").agg(F.sum("n").alias("awards"))
    order = [F.col("awards").desc(), F.col("map_name").asc()]
    return top_k(counts, order, 2**31 - 1).select("rank", "map_name", "awards")


def named_map_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and shares per map name, over all matches and among team games; unnamed maps are one group."""
    job = Job(spark, data_dir, "named_map_breakdown")
    names = job.read("maps").select("mapid", F.col("name").alias("map_name"))
    named = job.read("matches").select("match_id", "mapid", "is_team_game").join(names, "mapid", "left")
    sheets = {"map": (F.col("map_name"), None), "team_game_map": (F.col("map_name"), F.col("is_team_game"))}
    return breakdown(named, sheets, "match_id").withColumnRenamed("value", "map_name")


_DURATION = r"^PT(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?\z"


def match_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: matches, their seven-day mean and mean length, and the players of the day and of 28 days.

    A player counts from each day played until 28 days later or the next day
    played, whichever comes first.  The players of 28 days are thus a running
    sum of arrivals and departures, and no player is copied to every day.
    """
    job = Job(spark, data_dir, "match_activity_trend")
    parts = ((F.regexp_extract("match_duration", _DURATION, i), k) for i, k in ((1, 60), (2, 1), (3, 1 / 60)))
    length = F.when(F.col("match_duration").rlike(_DURATION), sum(F.coalesce(F.when(p != "", p).cast("double"), F.lit(0.0)) * k for p, k in parts))
    played = job.read("matches").where("completion_date is not null").select(
        "match_id", utc_day(F.col("completion_date")).alias("day"), length.alias("minutes")
    )
    per_day = played.groupBy("day").agg(F.count(F.lit(1)).alias("matches"), F.avg("minutes").alias("avg_minutes"))
    first, last = per_day.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first, last = dt.date(1970, 1, 2), dt.date(1970, 1, 1)

    gamers = job.read("match_details").where("player_gamertag is not null").select("match_id", "player_gamertag")
    seen = gamers.join(played.select("match_id", "day"), "match_id").select("player_gamertag", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("player_gamertag").orderBy("day"))
    leaves = F.least(following, F.date_add("day", 28))
    moves = F.array(
        F.struct("day", F.lit(1).alias("players"), F.lit(1).alias("change")),
        F.struct(leaves.alias("day"), F.lit(0).alias("players"), F.lit(-1).alias("change")),
    )
    players = seen.select(moves.alias("moves")).select(F.explode("moves").alias("m")).groupBy("m.day").agg(
        F.sum("m.players").alias("players"), F.sum("m.change").alias("change")
    )
    # One row for each calendar day from here on.
    days = period_spine(spark, first, last, name="day").join(per_day, "day", "left").join(players, "day", "left")
    days = days.na.fill(0, ["matches", "players", "change"])
    so_far = Window.orderBy("day")
    return days.select(
        "day", "matches", F.avg("matches").over(so_far.rowsBetween(-6, 0)).alias("avg_matches_7"), "players",
        F.sum("change").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("players_28"), "avg_minutes",
    )


def import_match_exports(spark: SparkSession, exports: str, schemas: dict[str, StructType]) -> DataFrame:
    """Load CSV exports into typed tables of the catalog, and profile every column of the stored tables.

    ``exports`` holds one folder of CSV files for each table of ``schemas``.
    Returns per table and column its type, the table's rows, and the column's
    NULLs and different values.
    """
    job = Job(spark, exports, "import_match_exports")
    tag = job.run_dir.rsplit("/", 1)[-1][:12]
    profiles = []
    for name, schema in schemas.items():
        table = f"loomkit_{name}_{tag}"
        read_csv(spark, join_path(exports, name), schema).write.option("path", job.path(name)).saveAsTable(table)
        profiles.append(column_profile(spark.table(table)).withColumn("table_name", F.lit(name)))
    columns = ["table_name", "column_name", "data_type", "row_count", "null_count", "distinct_count"]
    return reduce(DataFrame.unionAll, [p.select(columns) for p in profiles])
