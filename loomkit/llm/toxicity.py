"""Score texts for toxicity with a factorization machine over hashed words.

Besides a weight for each word, the model has a short vector for each, so that
two words can count for more, or less, together than each alone.  It knows the
words that tell about the label by themselves, and those that do so only beside
another word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.batches import byte_slices, freeing
from loomkit.llm.shared_tables import stored, without_documents
from loomkit.sources.tables import read_table

# Most labelled rows that the model is fitted on, taken by the hash of their ids.
TRAINING_ROWS = 12_000
# Hashed words that the model knows because they tell most about the label by themselves.
TERMS = 512
# Most frequent words, whose pairs are tested too, and the most pairs that add their words to the model.
FREQUENT = 1024
PAIRS = 128
HASH_BITS = 22
FACTORS = 4
# Standard deviations by which a word's share of toxic rows must differ from the usual share.
DEVIATION = 4.0
# The same for the rows that hold both words of a pair; there are many more pairs than words.
PAIR_DEVIATION = 7.0
# Training rows in which a word must occur.
RARE = 5
THRESHOLD = 0.7
STEPS = 600
# Bytes of text that are split into words at a time.
BLOCK = 1 << 20
WEIGHT_PENALTY = 1e-6
FACTOR_PENALTY = 1e-5

_WORD = re.compile(rb"[a-z\x80-\xff]+")


def held_out(doc_id: Column) -> Column:
    """Rows that are never learnt from: every third by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _term_hashes(text: bytes | None) -> np.ndarray:
    words = set(_WORD.findall(text.lower())) if text else ()
    return np.fromiter((zlib.crc32(w) & (1 << HASH_BITS) - 1 for w in words), np.int32, len(words))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """The texts of a batch; only a block of them is copied at a time."""
    for block in byte_slices(batch, "text", BLOCK):
        yield from block.column("text").cast(pa.binary()).to_pylist()


@freeing
def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(_term_hashes(t)) for t in _texts(batch)]
        columns = [batch.column("toxic"), pa.array(terms, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["toxic", "terms"])


@dataclass
class FactorizationMachine:
    """Weights and factors of the known terms, which are sorted by their hash."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, present: np.ndarray, toxic: np.ndarray) -> FactorizationMachine:
        """Fit to a 0/1 table of rows by terms with Adam steps on the penalised log loss."""
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        start = np.random.default_rng(7).normal(0, 0.05, (len(terms), FACTORS))
        values = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(terms)), start]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, STEPS + 1 if len(terms) else 1):
            bias, weights, factors = values
            # The table is by far the largest operand, so each step reads it only twice, along its rows.
            found = np.vstack([factors.T, factors.T**2, weights]) @ present.T
            sums, squares = found[:FACTORS], found[FACTORS:-1]
            error = _sigmoid(bias + found[-1] + _pairs(sums.T, squares.T)) - toxic
            back = np.vstack([error * sums, error]) @ present
            crossed, shared = back[:-1].T, back[-1]
            slopes = [
                np.array([error.mean()]),
                shared / len(toxic) + WEIGHT_PENALTY * weights,
                (crossed - shared[:, None] * factors) / len(toxic) + FACTOR_PENALTY * factors,
            ]
            for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(terms, float(values[0][0]), values[1], values[2])

    def score(self, hashes: np.ndarray) -> float:
        """Probability of a toxic label for a text with these term hashes."""
        known = np.flatnonzero(np.isin(self.terms, hashes))
        factors = self.factors[known]
        return float(
            _sigmoid(self.bias + self.weights[known].sum() + _pairs(factors.sum(axis=0), (factors**2).sum(axis=0)))
        )


def _pairs(sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Sum of the products of all pairs of factor vectors."""
    return 0.5 * (sums**2 - squares).sum(axis=-1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_pairs(present: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms of the pairs whose share of toxic rows differs most from what both terms alone suggest."""
    together = present.T @ present
    toxic_together = present.T @ (present * toxic[:, None].astype(present.dtype))
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    alone = (toxic_together.diagonal() + rate) / (together.diagonal() + 1)
    usual = np.clip(alone[:, None] + alone - rate, rate / 10, 1 - rate / 10)
    # One more row's worth of spread keeps chance hits of rare pairs out.
    deviation = np.triu(np.abs(toxic_together - together * usual) / np.sqrt(together * usual * (1 - usual) + 1), 1)
    first, second = np.nonzero(deviation >= PAIR_DEVIATION)
    best = np.argsort(-deviation[first, second], kind="stable")[:PAIRS]
    return np.unique([first[best], second[best]])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn ``labels.toxic`` from at most ``TRAINING_ROWS`` rows that aren't held out; null labels are skipped."""
    sample = (
        labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    # The sample's size is bounded, so it may be broadcast.
    rows = stored(
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_hashed, "toxic int, terms array<int>"),
        "toxicity_training",
    )
    count, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (toxic + 0.5) / (count + 1)
    usual = F.col("n") * rate
    seen = (
        rows.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .withColumn("deviation", F.abs(F.col("toxic") - usual) / F.sqrt(usual * (1 - rate)))
        .where(F.col("n") >= RARE)
    )
    telling = seen.where(F.col("deviation") >= DEVIATION).orderBy(F.desc("deviation"), "term").limit(TERMS).collect()
    frequent = seen.orderBy(F.desc("n"), "term").limit(FREQUENT).collect()
    terms = np.array(sorted({r.term for r in telling + frequent}), dtype=np.int32)
    known = F.array(*map(F.lit, terms.tolist())).cast("array<int>")
    found = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).toArrow()
    present = np.zeros((found.num_rows, len(terms)), dtype=np.float32)
    for row, hashes in enumerate(found.column("terms").to_pylist()):
        present[row, np.searchsorted(terms, hashes)] = 1
    labels_found = found.column("toxic").to_numpy()
    chosen = np.isin(terms, [r.term for r in telling])
    chosen[telling_pairs(present, labels_found)] = True
    return FactorizationMachine.fit(terms[chosen], present[:, chosen].astype(np.float64), labels_found)


def _scores(model: FactorizationMachine):
    @freeing
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(_term_hashes(t)) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"]
            )

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``held_out``, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.7 on.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; other columns are ignored and never enter a score.  A null or
    empty text gets the score of a text without known words.  Without any
    labels all texts score 0.5.
    """
    model = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, score double")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def without_toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, with all their columns."""
    return without_documents(documents, score_toxicity(documents, labels).where("predicted = 1"), "toxic_documents")
