"""Allow or block pages by rules on their host and path.

A rule is a host and the beginning of a path, such as ``example.org/en/``, or a
host alone; it fits the host itself and all its subdomains, and the longest
fitting rule decides.  Rules are indexed by the one of their words that is rarest among the
addresses, so an address runs only the patterns of rules that share such a
word with it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.tables import read_table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# The verdict on addresses that no rule fits.
OTHERWISE = "allow"

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, _ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _rule_rows(rules: Iterable[tuple[str, str]]) -> list[tuple[str, str, str, str]]:
    """Each rule once for each word that any address it fits must hold as a whole."""
    rows = []
    for rule, verdict in rules:
        pattern = rf"^(?:[^/]*\.)?\Q{rule}\E" + ("" if "/" in rule else r"(?=/|\z)")
        whole = re.sub(rf"{_WORD}$", "", rule) if "/" in rule else rule
        rows += [(rule, verdict, pattern, word) for word in dict.fromkeys(re.findall(_WORD, whole))]
    return rows


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, otherwise: str = OTHERWISE
) -> DataFrame:
    """Per page: ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  A null
    url, or one without ``://``, has an empty host and path and fits no rule.
    Of two fitting rules of equal length the alphabetically later one decides.
    Rows that repeat both the page and its address are returned once.
    """
    spark = pages.sparkSession
    columns = "rule string, verdict string, pattern string, word string"
    by_word = spark.createDataFrame(_rule_rows(rules), columns)
    addresses = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    words = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(_WORD), F.lit(0)))
    split = addresses.select("*", F.explode_outer(words).alias("word"))

    frequency = split.join(by_word.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("pages"))
    rank = F.struct(F.coalesce("pages", F.lit(0)), "word")
    index = (
        by_word.join(frequency, "word", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("word", rank).alias("word"))
    )
    fits = F.expr("rlike(concat(host, path), pattern)")
    best = F.max(F.when(fits, F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    return (
        split.join(index, "word", "left")
        .groupBy("page_id", "host", "path")
        .agg(best.alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the standard rules on every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
