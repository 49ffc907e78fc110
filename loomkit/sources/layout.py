"""Writing tables: partitioned, bucketed and sorted layouts, and their size report.

All writers take an explicit output path.  Partitioned writes use dynamic
partition overwrite, so rerunning a period replaces exactly that period's
partitions and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present in ``df``.

    Rows of one partition are gathered first, so that the number of files
    doesn't grow with the number of tasks; large partitions are split again.
    """
    (
        df.hint("rebalance", *map(F.col, by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def write_one_partition(df: DataFrame, table: str, column: str, value) -> None:
    """Replace the single partition ``<table>/<column>=<value>`` with ``df`` (which holds only that value).

    Writes straight into the partition folder, so only that folder is
    replaced; readers that point ``basePath`` at the table see the partition
    column again.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{column}={value}")


def read_partition(spark: SparkSession, path: str, column: str, value, schema=None) -> DataFrame:
    """Read one partition of a partitioned table (pruned at planning time).

    Returns an empty DataFrame with ``schema`` when the table or partition does
    not exist yet, which is how an incremental step starts from nothing.
    """
    try:
        df = spark.read.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.filter(F.col(column) == F.lit(value))


def write_bucketed(
    df: DataFrame,
    spark: SparkSession,
    table: str,
    path: str,
    key: str,
    n: int = 16,
) -> DataFrame:
    """Hash-bucket ``df`` on ``key`` into ``n`` buckets, sorted by key, as an external table.

    Joins between tables bucketed the same way on the join key read each bucket
    pair in one task and need no shuffle.
    """
    (
        df.repartition(n, key)
        .write.mode("overwrite")
        .bucketBy(n, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def write_sorted(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str],
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
    table: str | None = None,
) -> None:
    """Write Parquet clustered on ``sort_by`` within each file, for compression and skipping.

    Rows are range-partitioned on the partition and sort columns, so each file
    holds one contiguous, sorted slice; no global sort of the whole table is
    done.  A hash of the row comes last among the range keys, so a hot value
    spreads over several files.  With ``table``, the catalog knows the result by that name.
    """
    keys = [*partition_by, *sort_by]
    # Spark can't hash maps.
    hashed = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    out = df.repartitionByRange(partitions, *keys, hashed) if partitions else df.repartitionByRange(*keys, hashed)
    out = out.sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def layout_report(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Bytes and file count of each stored layout; files are listed, not read."""
    parts = []
    for label, path in tables.items():
        listing = spark.read.format("binaryFile").options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
        sizes = listing.load(path).agg(F.sum("length").alias("total_bytes"), F.count("length").alias("num_files"))
        parts.append(sizes.select(F.lit(label).alias("layout"), "total_bytes", "num_files"))
    return reduce(DataFrame.unionAll, parts)


def read_day(spark: SparkSession, table: str, column: str, value, schema=None) -> DataFrame | None:
    """Read one stored partition ``<table>/<column>=<value>`` keeping the partition column.

    Only that partition's folder is listed; with a known ``schema`` (including
    the partition column) no footer is read to infer it.  Returns ``None`` when
    the partition does not exist.
    """
    part = f"{table.rstrip('/')}/{column}={value}"
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(part)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def last_partition(spark: SparkSession, table: str, column: str):
    """The largest stored value of a partition column, or ``None`` when nothing is stored yet."""
    try:
        return spark.read.parquet(table).agg(F.max(column)).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _state_table_name(table: str, column: str, value) -> str:
    """A catalog name for one stored partition, unique to its folder."""
    import hashlib

    digest = hashlib.md5(f"{table.rstrip('/')}/{column}={value}".encode()).hexdigest()[:16]
    return f"loomkit_state_{digest}"


def write_bucketed_partition(df: DataFrame, table: str, column: str, value, keys: Sequence[str], buckets: int) -> None:
    """Replace partition ``<table>/<column>=<value>`` with ``df``, hash-bucketed on ``keys``.

    The folder is registered as an external bucketed table, so the next step
    that joins it on ``keys`` reads it already partitioned and shuffles only
    its other side.  The files are ordinary Parquet: the whole table still
    reads as one partitioned dataset.
    """
    (
        df.drop(column)
        .write.mode("overwrite")
        .bucketBy(buckets, *keys)
        .option("path", f"{table.rstrip('/')}/{column}={value}")
        .saveAsTable(_state_table_name(table, column, value))
    )


def read_bucketed_partition(
    spark: SparkSession, table: str, column: str, value, keys: Sequence[str], buckets: int, schema=None
) -> DataFrame | None:
    """Read a partition stored by ``write_bucketed_partition`` as a bucketed table, with ``column`` added.

    A folder written by an earlier session is registered again from its
    schema; ``None`` when the partition does not exist.
    """
    name = _state_table_name(table, column, value)
    if not spark.catalog.tableExists(name):
        folder = read_day(spark, table, column, value, schema)
        if folder is None:
            return None
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in folder.schema.fields if f.name != column)
        cols = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({cols}) "
            f"INTO {buckets} BUCKETS LOCATION '{table.rstrip('/')}/{column}={value}'"
        )
    return spark.table(name).withColumn(column, F.lit(value))


def upsert_partition(df: DataFrame, table: str, by: Sequence[str]) -> None:
    """Replace the partitions of ``table`` that ``df`` covers with ``df``.

    ``df`` may have been computed from those very partitions, so it is first
    materialised with a reliable checkpoint (in the session's shared checkpoint
    folder) to cut its lineage to the files about to be replaced.
    """
    staged = df.checkpoint(eager=True)
    write_partitioned(staged, table, by)


def open_table(spark: SparkSession, name: str, columns: str, path: str, by: str) -> None:
    """Make the table stored in ``path`` known to the catalog as ``name``, or a new one if nothing is stored there.

    ``columns`` lists names and types as in SQL, ``by`` the column that the
    table is partitioned by.  A catalog that forgets its tables between
    sessions finds the stored partitions again.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{path}'")
        if last_partition(spark, path, by) is not None:
            spark.catalog.recoverPartitions(name)


def put_partition(rows: DataFrame, name: str, by: str, value: int) -> None:
    """Add ``rows`` to a named table as its partition ``by=value``, in place of what a stopped write left there."""
    columns = ", ".join(f"`{c}`" for c in rows.sparkSession.table(name).columns if c != by)
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION ({by} = {int(value)}) SELECT {columns} FROM {{rows}}", rows=rows
    )


def period_spine(spark: SparkSession, start, end, step: int = 1, name: str = "period") -> DataFrame:
    """Inclusive series of integers or dates from ``start`` to ``end``; empty when ``start > end``."""
    import datetime as dt

    if isinstance(start, dt.date):
        days = (end - start).days
        if days < 0:
            return spark.range(0).select(F.lit(start).alias(name)).limit(0)
        return spark.range(0, days + 1, step).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
    if start > end:
        return spark.range(0).select(F.col("id").alias(name))
    return spark.range(start, end + 1, step).select(F.col("id").alias(name))
