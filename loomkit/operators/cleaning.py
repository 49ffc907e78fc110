"""Cleaning and validation of raw tables, as distributed jobs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn spaces into underscores; fail on a resulting clash."""
    new = [c.lower().replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def _missing(c: Column, numeric: bool) -> Column:
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def exact_medians(df: DataFrame, cols: Sequence[str], bins: int = 512) -> dict[str, float | None]:
    """Exact median of each column (NULL and NaN ignored), equal to Spark's ``percentile(c, 0.5)``.

    ``percentile`` merges a count per distinct value in one task, which has no
    bound on a large column.  Here every pass is a distributed aggregate that
    returns at most ``bins`` rows for each of a column's two middle ranks:

    1. one aggregate counts each column's values and its infinities, and finds
       the smallest and largest finite value;
    2. a rank is searched in a histogram of equal-width bins over the current
       range; the bin holding the rank (its rows, minimum and maximum) becomes
       the next range, and the rows below it are added to the rank offset;
    3. once the range holds at most ``bins`` rows, they are counted by value.

    The smallest and the largest value of a range never share a bin, so every
    range gets smaller.  An even count is interpolated as ``0.5 * lower + 0.5 *
    upper``, as ``percentile`` does.  All-missing columns give ``None``.
    """
    value, finite = F.col("v"), F.abs("v") < math.inf
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols]))
    vals = df.select(stacked).filter(value.isNotNull() & ~F.isnan(value))
    bounds = {
        r["c"]: r
        for r in vals.groupBy("c")
        .agg(
            F.count(F.lit(1)).alias("n"), F.count_if(value == -math.inf).alias("below"), F.count_if(finite).alias("finite"),
            F.min(F.when(finite, value)).alias("lo"), F.max(F.when(finite, value)).alias("hi"),
        )
        .collect()
    }
    found: dict[tuple[str, int], float] = {}
    # open searches: (column, rank) -> [lo, hi, rows below lo, rows in [lo, hi]]
    open_: dict[tuple[str, int], list] = {}
    for c, b in bounds.items():
        for rank in {(b["n"] - 1) // 2, b["n"] // 2}:
            if b["below"] <= rank < b["below"] + b["finite"]:
                open_[c, rank] = [b["lo"], b["hi"], b["below"], b["finite"]]
            else:
                found[c, rank] = -math.inf if rank < b["below"] else math.inf
    while open_:
        tags, bucket = [], F.lit(None)
        for i, ((c, _), (lo, hi, _, rows)) in enumerate(open_.items()):
            tags.append(F.when((F.col("c") == c) & value.between(lo, hi), F.lit(i)))
            half = hi / 2 - lo / 2
            if rows > bins and half > 0:
                place = F.floor((value / 2 - F.lit(lo / 2)) / F.lit(half) * F.lit(bins))
                bucket = F.when(F.col("t") == i, F.least(F.greatest(place, F.lit(0)), F.lit(bins - 1)).cast("double")).otherwise(bucket)
            else:
                bucket = F.when(F.col("t") == i, value).otherwise(bucket)
        histogram = (
            vals.select(F.explode(F.array_compact(F.array(*tags))).alias("t"), "v")
            .groupBy("t", bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        )
        parts: dict[int, list] = {}
        for r in histogram.collect():
            parts.setdefault(r["t"], []).append((r["lo"], r["hi"], r["n"]))
        for i, (key, (_, _, seen, _)) in enumerate(list(open_.items())):
            for lo, hi, rows in sorted(parts[i]):
                if seen + rows > key[1]:
                    open_[key] = [lo, hi, seen, rows]
                    break
                seen += rows
            if open_[key][0] == open_[key][1]:
                found[key] = open_.pop(key)[0]
    out: dict[str, float | None] = dict.fromkeys(cols)
    for c, b in bounds.items():
        lower, upper = found[c, (b["n"] - 1) // 2], found[c, b["n"] // 2]
        out[c] = lower if lower == upper else 0.5 * lower + 0.5 * upper
    return out


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fill missing values (NULL or NaN) of ``cols`` with the column's exact median or mean.

    The statistics are computed first (``exact_medians``, or one ``avg``
    aggregate) and applied as literals, as Spark's own ``Imputer`` does: no
    join.  Present values are never changed; an all-missing column stays NULL.
    """
    if strategy not in ("median", "mean"):
        raise ValueError("strategy must be 'median' or 'mean'")
    if strategy == "median":
        fills = exact_medians(df, cols)
    else:
        present = [F.avg(F.when(~_missing(F.col(c), True), F.col(c).cast("double"))).alias(c) for c in cols]
        fills = df.agg(*present).first().asDict()
    out = []
    types = dict(df.dtypes)
    for c in df.columns:
        if c in cols:
            fill = F.lit(fills[c]).cast("double").cast(types[c])
            filled = F.when(_missing(F.col(c), True), fill).otherwise(F.col(c))
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def validate(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
    patterns: Mapping[str, str] = {},
    ranges: Mapping[str, Column] = {},
    enums: Mapping[str, Sequence[str]] = {},
    types: Mapping[str, str] = {},
) -> DataFrame:
    """Violation counts of declared constraints, one row per check; rows are never dropped.

    * ``not_null``: rows where the column is NULL
    * ``unique``: rows beyond the first for each key occurring more than once
    * ``patterns``: non-NULL values not fully matching a regular expression
    * ``ranges``: rows where a given violation predicate holds
    * ``enums``: non-NULL values outside an allowed list
    * ``types``: non-NULL values that do not convert to the declared type

    Row-level checks run in one aggregate; each uniqueness check is one grouped
    count with partial aggregation.
    """
    checks: list[tuple[str, str, Column]] = []
    for c in not_null:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, rx in patterns.items():
        checks.append(("format", c, F.col(c).isNotNull() & ~F.col(c).rlike(rx)))
    for c, pred in ranges.items():
        checks.append(("range", c, F.coalesce(pred, F.lit(False))))
    for c, allowed in enums.items():
        checks.append(("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    for c, dtype in types.items():
        checks.append(("type", c, F.col(c).isNotNull() & F.col(c).try_cast(dtype).isNull()))
    parts = []
    if checks:
        counts = df.agg(*[F.count_if(pred).alias(f"_v{i}") for i, (_, _, pred) in enumerate(checks)])
        stack = F.inline(
            F.array(
                *[
                    F.struct(F.lit(kind).alias("check"), F.lit(col).alias("column"), F.col(f"_v{i}").alias("violations"))
                    for i, (kind, col, _) in enumerate(checks)
                ]
            )
        )
        parts.append(counts.select(stack))
    for key in unique:
        dup = df.groupBy(*key).count().agg(F.sum(F.when(F.col("count") > 1, F.col("count") - 1).otherwise(0)).alias("v"))
        parts.append(
            dup.select(
                F.lit("unique").alias("check"), F.lit(",".join(key)).alias("column"),
                F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name``, ``data_type``, ``row_count``, ``null_count`` and ``distinct_count``.

    Every column's values are counted in one aggregation over (column, value)
    entries, so a frequent value is added up before it is shuffled.
    """
    types = dict(df.dtypes)
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in types))
    values = df.select(F.explode(entries).alias("e")).groupBy("e.column_name", "e.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    known = df.sparkSession.createDataFrame(list(types.items()), "column_name string, data_type string")
    return known.join(found, "column_name", "left").select(
        "column_name", "data_type", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count"))
    )
