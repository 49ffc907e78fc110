"""Shared plumbing for the jobs: reading raw tables and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.tables import read_table, with_file_order
from loomkit.workspace import join_path, new_run_dir


class Job:
    """One run of a job: its session, the raw-table folder and an output folder.

    The output folder is a new one, or ``state_dir``, in which an earlier run
    left its tables for this one to continue.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, state_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self._run_dir = state_dir

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, self.name)
        return self._run_dir

    def path(self, *parts: str) -> str:
        return join_path(self.run_dir, *parts)

    def read(self, name: str, ordered: bool = False, schema=None) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name, schema=schema)
        return with_file_order(df) if ordered else df

    def scalar(self, df: DataFrame):
        """One value from a one-row aggregate (a parameter such as the last season)."""
        return df.first()[0]


def max_value(df: DataFrame, col: str):
    return df.agg(F.max(col)).first()[0]


def min_value(df: DataFrame, col: str):
    return df.agg(F.min(col)).first()[0]
