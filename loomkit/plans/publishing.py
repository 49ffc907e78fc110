"""Publishing the hit log day by day, behind an audit.

New days are written to a staging folder first.  The audit's verdicts are then
stored, and last the catalog is told where each day lies: as a partition of the
published table or of the held one.  Readers of the published table see a day
from that moment, as a whole, and no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.dates import utc_day
from loomkit.plans.base import Job
from loomkit.sources.layout import write_partitioned
from loomkit.sources.tables import WEB_EVENTS_SCHEMA

AUDIT_COLUMNS = (
    "event_date date, hits long, incomplete long, batch int, expected_hits double, incomplete_share double, "
    "reason string, status string"
)
# The folder that Spark writes rows without a partition value to.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def audit_days(counts: DataFrame, days_before: int = 7, most_incomplete: float = 0.05) -> DataFrame:
    """Judge every calendar day from the first to the last by ``event_date``, ``hits`` and ``incomplete`` hits.

    A day is held if it has no hits, fewer than half or more than twice the mean
    of the ``days_before`` days before it, or too large a share of incomplete
    hits; ``reason`` names the first of these.  Hits without a date are always held.
    Other columns are kept.
    """
    span = counts.agg(F.sequence(F.min("event_date"), F.max("event_date")).alias("days"))
    days = span.select(F.explode("days").alias("event_date")).join(counts, "event_date", "full_outer")
    # One row a day; hits without a date stand alone.
    before = Window.partitionBy(F.isnull("event_date")).orderBy("event_date").rowsBetween(-days_before, -1)
    share = F.try_divide(F.col("incomplete").cast("double"), F.col("hits"))
    reason = (
        F.when(F.col("event_date").isNull(), "no_date")
        .when(F.col("hits") == 0, "empty")
        .when((F.col("hits") * 2 < F.col("expected_hits")) | (F.col("hits") > F.col("expected_hits") * 2), "volume")
        .when(F.col("incomplete_share") > most_incomplete, "incomplete")
    )
    return (
        days.fillna(0, ["hits", "incomplete"])
        .withColumn("expected_hits", F.avg("hits").over(before))
        .withColumn("incomplete_share", share)
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), "published").otherwise("held"))
    )


def _place_days(spark: SparkSession, audits: DataFrame, staged: str, tables: dict[str, str]) -> None:
    """Add every judged day to the table of its status; days that are there already stay as they are."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WEB_EVENTS_SCHEMA)
    for status, table in tables.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, event_date date) USING parquet "
            f"PARTITIONED BY (event_date) LOCATION '{staged}_{status}'"
        )
        # One row a day.
        days = audits.where((F.col("status") == status) & (F.col("hits") > 0)).select("event_date", "batch").collect()
        places = [
            f"PARTITION (event_date = {f"DATE'{day}'" if day else 'NULL'}) "
            f"LOCATION '{staged}/batch={batch}/event_date={day or _NO_VALUE}'"
            for day, batch in days
        ]
        if places:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(places)}")


def publish_days(hits: DataFrame, path: str, tables: dict[str, str]) -> DataFrame:
    """Stage, judge and place the days of ``hits`` that weren't judged before; returns all verdicts so far.

    ``tables`` names the tables for ``published`` and ``held`` days.  A day is
    judged once, with the hits that the log holds then, so pass only days that
    are complete.  A run that was stopped is made up for by the next one.
    """
    spark = hits.sparkSession
    staged, verdicts = f"{path}/staged", f"{path}/audits"
    # Makes the folder on the first run.
    spark.createDataFrame([], AUDIT_COLUMNS).write.mode("append").parquet(verdicts)
    judged = spark.read.schema(AUDIT_COLUMNS).parquet(verdicts)
    batch = (judged.agg(F.max("batch")).first()[0] or 0) + 1

    old = judged.select(F.col("event_date").alias("old_date"))
    new = hits.join(old, F.col("event_date").eqNullSafe(F.col("old_date")), "left_anti")
    write_partitioned(new, f"{staged}/batch={batch}", ["event_date"])
    stage = spark.read.schema(hits.schema).parquet(f"{staged}/batch={batch}")
    counts = stage.groupBy("event_date").agg(
        F.count("*").alias("hits"), F.count_if(F.col("url").isNull() | F.col("host").isNull()).alias("incomplete")
    )
    known = judged.select("event_date", "hits", "incomplete", "batch").unionByName(
        counts.withColumn("batch", F.lit(batch))
    )
    audited = audit_days(known).fillna(batch, ["batch"]).where(F.col("batch") == batch)
    audited.coalesce(1).write.mode("append").parquet(verdicts)

    judged = spark.read.schema(AUDIT_COLUMNS).parquet(verdicts)
    _place_days(spark, judged, staged, tables)
    return judged


def publish_audited_days(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish each day of the hit log that passes its audit and hold back the others; returns the verdict on every day."""
    job = Job(spark, data_dir, "publish_audited_days", state_dir)
    hits = job.read("web_events", schema=WEB_EVENTS_SCHEMA).withColumn("event_date", utc_day("event_time"))
    run = job.run_dir.rstrip("/").rsplit("/", 1)[-1][:12]
    tables = {status: f"loomkit_{status}_hits_{run}" for status in ("published", "held")}
    return publish_days(hits, job.run_dir, tables).select(
        "event_date", "hits", "expected_hits", "incomplete_share", "status", "reason"
    )
