"""One value that holds most rows is spread over tasks and files, with the same results."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from loomkit.sources.layout import write_partitioned, write_sorted


def test_sorted_layout_spreads_one_value_over_files(spark, tmp_path):
    rows = spark.range(8000).select(F.lit("ranked").alias("playlist"), "id", F.create_map("id", "id").alias("extra"))
    write_sorted(rows, str(tmp_path / "sorted"), ["playlist"], partitions=8)
    assert len(list((tmp_path / "sorted").glob("*.parquet"))) > 4
    assert spark.read.parquet(str(tmp_path / "sorted")).select("id").distinct().count() == 8000


def test_partitioned_files_do_not_grow_with_the_number_of_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, numPartitions=40).withColumn("day", F.col("id") % 5)
    write_partitioned(rows, str(tmp_path / "days"), ["day"])
    assert len(list((tmp_path / "days").glob("day=*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "days")).count() == 4000
