"""Reading the warehouse's raw tables.

Each raw table is one Parquet dataset ``<base>/<name>.parquet``.  Readers keep
Spark's lazy scan so that Catalyst can prune columns and push filters into the
Parquet reader.  ``with_file_order`` exposes each row's position in its file,
which is how "the first row in file order" is made well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from loomkit.workspace import join_path

FILE_COL = "_src_file"
ROW_COL = "_src_row"

# Declared schemas of the raw tables that are loaded with an explicit schema.
WEB_EVENTS_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("referrer", StringType()),
        StructField("user_id", LongType()),
        StructField("device_id", LongType()),
        StructField("host", StringType()),
        StructField("event_time", TimestampType()),
    ]
)
HIT_STREAM_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_timestamp", TimestampType()),
        StructField("value", StringType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return join_path(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Lazy scan of one raw table, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_src_file`` and ``_src_row``: the file and row position each row was read from.

    Must be applied directly to a file scan.  Sorting on the two columns gives
    file order, independent of how Spark splits the files into tasks.
    """
    return df.withColumn(FILE_COL, F.col("_metadata.file_path")).withColumn(ROW_COL, F.col("_metadata.row_index"))


# One spelling of CSV for writing and reading: NULL is nothing between two commas, empty text is a pair of
# quotes, and a quote inside text is doubled.
_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV text with a header, from which ``read_csv`` gets back every row as it was."""
    df.write.options(**_CSV, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with a header as typed columns.

    Quoted text may hold commas, quotes, line breaks and outer blanks; empty
    text stays different from NULL.  A row that doesn't fit the schema stops
    the load.  As quotes may span lines, each file is read by one task, so a
    large table should come as many files.
    """
    # What stands for a missing value while reading; it must differ from every text.
    missing = "\0 no value \0"
    reader = spark.read.options(**_CSV, nullValue=missing, emptyValue="", multiLine=True, mode="FAILFAST", enforceSchema=False)
    return reader.schema(schema).csv(path)


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames passed by name, without registering global views."""
    return spark.sql(text, **frames)
