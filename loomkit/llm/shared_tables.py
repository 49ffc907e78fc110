"""Tables that a job writes in the shared folder and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomkit.workspace import join_path, new_run_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write the rows below the session's checkpoint folder and read them back.

    This cuts the lineage, survives the loss of executors, and lets Spark plan
    later joins from the table's real size.
    """
    spark = frame.sparkSession
    path = join_path(new_run_dir(spark, job), "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def without_documents(documents: DataFrame, rejected: DataFrame, job: str) -> DataFrame:
    """The documents whose ``doc_id`` isn't among the rejected ones, with all their columns."""
    gone = stored(rejected.select("doc_id").distinct(), job)
    return documents.join(gone, documents["doc_id"] == gone["doc_id"], "left_anti")
