"""Pack tokenized documents into training sequences of a fixed length.

At most two pieces above a third of the capacity fit into one sequence, so
those are matched in pairs first; smaller pieces then fill the tightest gaps.
Only the number of pieces of each length matters for that.  The plan is
therefore made from a histogram with one row for each length up to the
capacity, and every piece finds its place by its rank among equally long ones.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.batches import byte_slices, freeing
from loomkit.llm.shared_tables import stored
from loomkit.llm.token_ids import encoder, tokenizer_path
from loomkit.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
# Bytes of text that are encoded at a time.
CHUNK = 1 << 20

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


def _cut(path: str, capacity: int, end_id: int):
    @freeing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for chunk in byte_slices(batch, "text", CHUNK):
                ids, counts = encoder(path).encode(chunk.column("text").cast(pa.binary()).to_pylist())
                raw = np.insert(ids, np.cumsum(counts), end_id).astype("<u4").tobytes()
                rows, at = [], 0
                for doc_id, size in zip(chunk.column("doc_id").to_pylist(), (counts + 1).tolist(), strict=True):
                    for piece, start in enumerate(range(0, size, capacity)):
                        length = min(capacity, size - start)
                        checksum = zlib.crc32(raw[4 * (at + start) : 4 * (at + start + length)])
                        rows.append((doc_id, piece, start, length, checksum, task, int(seen[length])))
                        seen[length] += 1
                    at += size
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


@dataclass
class Plan:
    """Where the pieces of each length go: runs of equally filled sequences.

    A run takes ``bins * copies`` pieces of one length, ``copies`` into each of
    ``bins`` sequences from ``first_bin`` on, at ``offset``.
    """

    capacity: int
    sequences: int = 0
    runs: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    gaps: list[int] = field(default_factory=list)
    open_bins: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def open(self, bins: int) -> int:
        first, self.sequences = self.sequences, self.sequences + bins
        return first

    def place(self, length: int, first_bin: int, bins: int, copies: int, offset: int) -> None:
        self.runs.setdefault(length, []).append((first_bin, bins, copies, offset))

    def leave(self, gap: int, first_bin: int, bins: int) -> None:
        if bins and gap:
            if not self.open_bins.get(gap):
                insort(self.gaps, gap)
            self.open_bins.setdefault(gap, []).append((first_bin, bins))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        at = bisect_left(self.gaps, length)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        first, bins = self.open_bins[gap].pop()
        if not self.open_bins[gap]:
            self.gaps.pop(at)
        return gap, first, bins


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for so many pieces of each length."""
    plan, left = Plan(capacity), dict(histogram)
    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        at = len(large)
        while left[length]:
            # The longest partner that still fits; an equally long one needs a second piece.
            at = min(at, bisect_left(large, min(length, capacity - length) + 1)) - 1
            while at >= 0 and left[large[at]] < (2 if large[at] == length else 1):
                at -= 1
            partner = large[at] if at >= 0 else 0
            same = partner == length
            bins = left[length] // 2 if same else min(left[length], left[partner]) if partner else left[length]
            first = plan.open(bins)
            plan.place(length, first, bins, 2 if same else 1, 0)
            left[length] -= bins * (2 if same else 1)
            if partner and not same:
                plan.place(partner, first, bins, 1, length)
                left[partner] -= bins
            plan.leave(capacity - length - partner, first, bins)
            at += 1
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[length]
        while count:
            gap, first, bins = plan.tightest(length) or (capacity, None, -(-count // (capacity // length)))
            first = plan.open(bins) if first is None else first
            copies = min(gap // length, count)
            used = min(bins, count // copies)
            plan.place(length, first, used, copies, capacity - gap)
            plan.leave(gap - copies * length, first, used)
            plan.leave(gap, first + used, bins - used)
            count -= used * copies
    return plan


def _placed(plan: Plan, histogram: dict[int, int]):
    """Look up the places of pieces, numbered by length and then by rank."""
    lengths = sorted(plan.runs)
    runs = np.array([run for n in lengths for run in plan.runs[n]], dtype=np.int64).reshape(-1, 4)
    first_bin, bins, copies, offset = runs.T
    starts = np.cumsum(bins * copies) - bins * copies
    first = np.zeros(plan.capacity + 1, dtype=np.int64)
    first[lengths] = np.cumsum([0, *(histogram[n] for n in lengths)])[:-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = first[length] + batch.column("rank").to_numpy()
            run = np.searchsorted(starts, number, side="right") - 1
            within = number - starts[run]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(n) for n in names),
                    pa.array(first_bin[run] + within // copies[run]),
                    pa.array(offset[run] + within % copies[run] * length),
                ],
                names=[*names, "sequence_id", "offset"],
            )

    return place


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Pack every document, with ``end_id`` after its ids, into sequences of at most ``capacity`` ids.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Only a document longer than
    the capacity is cut.  A null or empty text is the end id alone.  Only
    ``doc_id`` and ``text`` are read; rows that repeat a ``doc_id`` are packed
    as separate documents.
    """
    pieces = stored(
        documents.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity, end_id), _PIECES), "token_pieces"
    )
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    # One row for each length, so at most as many as the capacity.
    histogram = {r.length: r.pieces for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.mapInArrow(
        _placed(plan_sequences(histogram, capacity), histogram),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's ids in sequences of 4096 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
