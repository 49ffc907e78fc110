"""Find the documents that match a text best by its words.

A document is a vector with an impact for each word, an item one with a weight
for each.  Document vectors are dealt out by length, the longest first, and
searched in buckets of similar length.  An item skips a bucket in which no
vector is long enough to reach its tenth best score so far.  Inside a bucket
its heaviest words are added up and the rest is bounded from above, and only
documents that may still enter the ranking are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, StructField, StructType

from loomkit.llm.batches import byte_slices, freeing
from loomkit.llm.shared_tables import stored
from loomkit.sources.tables import read_table

RANKS = 10
# Distinct words of items that are searched for at a time; more items are searched in further passes.
ITEM_WORDS = 200_000
# Documents in a bucket; the one with the longest vectors is searched first and gives all others a bound.
BUCKET = 5000
# Heaviest words of an item that are added up before the rest is bounded.
HEAVY = 6
# Bytes of text that are split into words at a time.
BLOCK = 1 << 20
# Bounds are compared in floating point; this covers their rounding.
_SLACK = 1 + 1e-9

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same words in UTF-8 bytes: A-Z become a-z, and every other ASCII character but digits ends a word.
_FOLDED = bytes(
    code if code > 127 or chr(code).isdigit() else ord(chr(code).lower()) if chr(code).isalpha() else 32
    for code in range(256)
)


def item_words(items: DataFrame) -> DataFrame:
    """``item_id``, ``word`` and ``uses`` for every item; equal rows count once, different texts of an item add up."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (
        items.select("item_id", "text")
        .distinct()
        .select("item_id", F.explode(F.split(lower, _BREAKS)).alias("word"))
        .where("word <> ''")
        .groupBy("item_id", "word")
        .agg(F.count("*").alias("uses"))
    )


def _word_counts(numbers: dict[bytes, int]):
    """Per document: how many words it has, and which of the numbered words it holds how often."""

    @freeing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in byte_slices(batch, "text", BLOCK):
                lengths, words, uses = [], [], []
                for text in block.column("text").cast(pa.binary()).to_pylist():
                    found = text.translate(_FOLDED).split() if text else []
                    known = np.fromiter((numbers[w] for w in found if w in numbers), np.int32)
                    distinct, counts = np.unique(known, return_counts=True)
                    lengths.append(len(found))
                    words.append(distinct)
                    uses.append(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(lengths, pa.int64()),
                        pa.array(words, pa.list_(pa.int32())),
                        pa.array(uses, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_words", "words", "uses"],
                )

    return count


@dataclass
class Item:
    """An item's words, heaviest first, with their weights, and the best documents found so far."""

    words: np.ndarray
    weights: np.ndarray
    lowest: int = 1
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    documents: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    def offer(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Keep the highest scores above 0; of equal ones those with the smallest ``doc_id``."""
        some = scores >= self.lowest
        scores = np.concatenate([self.scores, scores[some]])
        documents = np.concatenate([self.documents, documents[some]])
        best = np.lexsort((documents, -scores))[:RANKS]
        self.scores, self.documents = scores[best], documents[best]
        if len(best) == RANKS:
            self.lowest = max(self.lowest, int(self.scores[-1]))


class Bucket:
    """Document vectors of similar length, with their impacts also sorted by word."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.documents = rows.column("doc_id").to_numpy()
        self.squares = rows.column("squares").to_numpy()
        column = rows.column("words")
        sizes = np.diff(column.offsets.to_numpy())
        words = column.flatten().to_numpy().astype(np.int64)
        impacts = rows.column("impacts").flatten().to_numpy()
        owners = np.repeat(np.arange(len(sizes)), sizes)
        # Sorted by word and then by document.
        order = np.lexsort((owners, words))
        self.places = words[order] * len(sizes) + owners[order]
        self.owners, self.impacts = owners[order], impacts[order]

    def search(self, item: Item) -> None:
        weights = item.weights.astype(np.float64)
        if math.sqrt((weights**2).sum() * self.squares.max()) * _SLACK < item.lowest:
            return
        count = len(self.documents)
        score, rest = np.zeros(count), self.squares.copy()
        starts, ends = np.searchsorted(self.places, [item.words[:HEAVY] * count, (item.words[:HEAVY] + 1) * count])
        for weight, start, end in zip(weights.tolist(), starts.tolist(), ends.tolist(), strict=False):
            at, impacts = self.owners[start:end], self.impacts[start:end]
            score[at] += weight * impacts
            rest[at] -= impacts**2
        bound = score + np.sqrt(rest * (weights[HEAVY:] ** 2).sum()) * _SLACK
        left = np.flatnonzero(bound * _SLACK + 1 >= item.lowest)
        if len(left):
            item.offer(self._scores(item, left), self.documents[left])

    def _scores(self, item: Item, at: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        wanted = item.words[:, None] * len(self.documents) + at
        places = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        impacts = np.where(self.places[places] == wanted, self.impacts[places], 0)
        return item.weights @ impacts


def _best_documents(items: list[tuple[np.ndarray, np.ndarray, int]]):
    """The best documents of a task's rows for every item, given the score that each must reach."""

    @freeing
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Item(*item) for item in items]
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                bucket = Bucket(batch.slice(start, BUCKET))
                for item in own:
                    bucket.search(item)
        numbers = np.repeat(np.arange(len(own), dtype=np.int32), [len(item.scores) for item in own])
        none = np.zeros(0, dtype=np.int64)
        documents = np.concatenate([none, *(item.documents for item in own)])
        scores = np.concatenate([none, *(item.scores for item in own)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(documents), pa.array(scores)], names=["item", "doc_id", "score"]
        )

    return search


def _search(documents: DataFrame, words: DataFrame) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of at least the best documents for each item among ``words``."""
    spark = documents.sparkSession
    uses: dict[object, dict[bytes, int]] = {}
    for row in words.toLocalIterator():
        uses.setdefault(row.item_id, {})[row.word.encode()] = row.uses
    numbers = {word: n for n, word in enumerate(sorted({w for own in uses.values() for w in own}))}
    counted = stored(
        documents.select("doc_id", "text").mapInArrow(
            _word_counts(numbers), "doc_id long, n_words long, words array<int>, uses array<long>"
        ),
        "word_counts",
    )
    texts, total = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # One row for each word of the items.
    holding = counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    weight = np.zeros(len(numbers), dtype=np.int64)
    for row in holding:
        weight[row.word] = math.floor(1000 * math.log((2 * texts + 2) / (2 * row["count"] + 1)))
    items = []
    for own in uses.values():
        places = np.array([numbers[w] for w in own], dtype=np.int64)
        weights = weight[places] * np.array(list(own.values()), dtype=np.int64)
        heaviest = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
        items.append((places[heaviest], weights[heaviest]))

    size = f"(25 + (75 * n_words * {texts}L) div {max(total, 1)}L)"
    vectors = counted.where("size(words) > 0").select(
        "doc_id", "words", F.expr(f"transform(uses, u -> (1000000000 * u) div (1000 * u + 8 * {size}))").alias("impacts")
    )
    vectors = vectors.withColumn("squares", F.expr("aggregate(impacts, 0L, (sum, i) -> sum + i * i)"))
    found = "item int, doc_id long, score long"
    longest = vectors.orderBy(F.desc("squares"), "doc_id").limit(BUCKET)
    reached: dict[int, list[int]] = {}
    for row in longest.mapInArrow(_best_documents([(*item, 1) for item in items]), found).collect():
        reached.setdefault(row.item, []).append(row.score)
    bounded = [
        (*item, sorted(reached[n])[-RANKS] if len(reached.get(n, ())) >= RANKS else 1) for n, item in enumerate(items)
    ]
    best = (
        vectors.repartitionByRange(F.desc("squares"), "doc_id")
        .sortWithinPartitions(F.desc("squares"))
        .mapInArrow(_best_documents(bounded), found)
    )
    types = StructType([StructField("item", IntegerType()), words.schema["item_id"]])
    return best.join(spark.createDataFrame(list(enumerate(uses)), types), "item").select("item_id", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z.  A word weighs more the fewer documents hold it, and counts for less
    in a long document.  Only scores above 0 are ranked, equal ones by
    ascending ``doc_id``, so an item without words, or whose words no document
    holds, has no rows.  Equal rows of ``items`` count once; different texts
    under one ``item_id``, null included, make up one item.  Documents without
    a ``doc_id`` are left out, and rows that repeat one are ranked separately.
    Other columns are ignored.
    """
    documents = documents.where("doc_id is not null")
    words = stored(item_words(items), "item_words")
    passes = math.ceil(words.count() / ITEM_WORDS)
    number = F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1)))
    found = _search(documents, words.where(number == 0))
    for n in range(1, passes):
        found = found.unionAll(_search(documents, words.where(number == n)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RANKS)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
