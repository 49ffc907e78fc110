"""Find documents that contain passages of a benchmark.

The search is winnowing: every window of ``WINDOW`` words keeps the smallest
hash of its ``GRAM``-word runs, so two equal windows keep equal hashes.  The
kept hashes of the documents are joined with those of the benchmark, and only
documents with a common hash are compared word by word.  All steps are Spark
SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.shared_tables import stored, without_documents
from loomkit.sources.tables import read_table

WINDOW = 10
GRAM = 4

_SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and any non-ASCII characters, with A-Z in lower case."""
    plain = F.translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _slide(frame: DataFrame, column: str, size: int, combine) -> DataFrame:
    """Combine every ``size`` consecutive elements of an array column by doubling; the tail holds partial windows."""

    def step(current: DataFrame, by: int) -> DataFrame:
        later = F.slice(column, F.lit(by + 1), F.size(column))
        return current.withColumn(column, F.zip_with(column, later, combine))

    width = 1
    while width * 2 <= size:
        frame, width = step(frame, width), width * 2
    return step(frame, size - width) if width < size else frame


def with_kept_hashes(frame: DataFrame, length: int, column: str) -> DataFrame:
    """Add the kept hash of every window of ``length`` words; element i belongs to the window starting at word i."""
    gram = min(GRAM, length)
    frame = frame.withColumn(column, F.transform("words", lambda w: F.xxhash64(w)))
    frame = _slide(frame, column, gram, lambda a, b: F.xxhash64(a, b))
    frame = _slide(frame, column, length - gram + 1, lambda a, b: F.least(a, b))
    return frame.withColumn(column, F.slice(column, 1, F.greatest(F.size("words") - length + 1, F.lit(0))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct word windows of the items: ``length``, ``window`` text, its kept hash and the items that hold it.

    An item of fewer than ``WINDOW`` words is one window of its own length; an
    item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    parts = []
    for length in range(1, WINDOW + 1):
        size = F.size("words")
        own = items.where(size >= length if length == WINDOW else size == length)
        parts.append(
            with_kept_hashes(own, length, "hashes")
            .select("item", "words", F.posexplode("hashes").alias("start", "hash"))
            .select(
                "item",
                "hash",
                F.lit(length).alias("length"),
                F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("window"),
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows.groupBy("length", "window").agg(F.first("hash").alias("hash"), F.collect_set("item").alias("items"))


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words in all, words inside benchmark windows, and the items whose windows occur.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_words``, ``n_hit`` and ``items`` (ids as sorted strings).  A null text
    has no words.  A window of an item without an id is hit but adds no item.
    Rows that share a ``doc_id`` are one document whose windows are pooled.
    """
    texts = documents.select("doc_id", "text")
    windows = stored(benchmark_windows(benchmark), "benchmark_windows")
    # At most WINDOW different lengths, whatever the benchmark's size.
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    counted = texts.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    if not lengths:
        nothing = F.array().cast("array<string>")
        return counted.withColumn("n_hit", F.lit(0).cast("long")).withColumn("items", nothing)

    hashed = texts.select("doc_id", words_of(F.col("text")).alias("words"))
    for length in lengths:
        hashed = with_kept_hashes(hashed, length, f"hashes_{length}")
    kept = hashed.select(
        "doc_id", F.explode(F.array_distinct(F.concat(*[f"hashes_{n}" for n in lengths]))).alias("hash")
    )
    suspects = stored(
        kept.join(windows.select("hash").distinct(), "hash")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("common")),
        "benchmark_suspects",
    )

    compared = texts.join(suspects, "doc_id").select("doc_id", "common", words_of(F.col("text")).alias("words"))
    found = None
    for length in lengths:
        starts = F.filter(
            F.transform("hashes", lambda h, i: F.when(F.array_contains("common", h), i)), lambda i: i.isNotNull()
        )
        part = (
            with_kept_hashes(compared, length, "hashes")
            .select("doc_id", "words", F.explode(starts).alias("start"))
            .select(
                "doc_id",
                "start",
                F.lit(length).alias("length"),
                F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("window"),
            )
        )
        found = part if found is None else found.unionAll(part)
    hits = found.join(windows.select("length", "window", "items"), ["length", "window"])

    def extend(done: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))
        return F.struct(
            (done["words"] + new).alias("words"), F.greatest(done["reach"], span["end"]).alias("reach")
        )

    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        extend,
    )
    per_document = hits.groupBy("doc_id").agg(
        covered["words"].cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return counted.join(stored(per_document, "benchmark_hits"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found in it."""
    found = contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no window of the benchmark, with all their columns."""
    found = contaminated_words(documents, benchmark).where("n_hit > 0")
    return without_documents(documents, found, "contaminated_documents")
