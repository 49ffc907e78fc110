"""Cleaning and validation jobs over the player-season table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.cleaning import impute, normalize_names, validate
from loomkit.operators.common import drop_duplicate_rows
from loomkit.plans.base import Job

SEASON_STATS = ("gp", "pts", "reb", "ast", "netrtg", "oreb_pct", "dreb_pct", "usg_pct", "ts_pct", "ast_pct")
# Declared text formats of the season table: height like 6-7; draft year of four digits or Undrafted.
HEIGHT_FORMAT = r"^[0-9]-[0-9]{1,2}\z"
DRAFT_YEAR_FORMAT = r"^([0-9]{4}|Undrafted)\z"


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season table with normalised column names (unchanged rows)."""
    return normalize_names(Job(spark, data_dir, "normalize_column_names").read("player_seasons"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistics with missing values filled by the exact column median, after deduplication."""
    job = Job(spark, data_dir, "impute_median")
    staged = job.path("distinct_rows")
    # stored once: the median search reads the distinct rows in several passes
    drop_duplicate_rows(job.read("player_seasons")).write.mode("overwrite").parquet(staged)
    return impute(spark.read.parquet(staged), SEASON_STATS, "median")


def validate_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts for required columns, the (player, season) key and text formats."""
    df = Job(spark, data_dir, "validate_player_seasons").read("player_seasons")
    return validate(
        df,
        not_null=["player_name", "season"],
        unique=[["player_name", "season"]],
        patterns={"height": HEIGHT_FORMAT, "draft_year": DRAFT_YEAR_FORMAT},
        ranges={"pts": F.col("pts").isNotNull() & ((F.col("pts") < 0) | F.isnan("pts"))},
    )
