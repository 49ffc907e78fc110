"""Store a corpus as token ids, one wavelet matrix for each shard.

A store is a folder of Parquet files with one row each: a shard's documents in
ascending ``doc_id`` order, and their ids as bit planes with rank tables.
Single tokens, counts and occurrences can be read from a shard's row without
unpacking it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.batches import byte_slices
from loomkit.llm.token_ids import encoder, tokenizer_path
from loomkit.llm.wavelet_matrix import WaveletMatrix
from loomkit.sources.tables import read_table
from loomkit.workspace import join_path, new_run_dir

END_ID = 2
# A shard is closed once it holds so many ids; a longer document makes a longer shard.
SHARD_IDS = 4 << 20
# Bytes of text that are encoded at a time.
CHUNK = 8 << 20

_SCHEMA = pa.schema(
    [
        ("task", pa.int32()),
        ("shard", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
        ("ranks", pa.list_(pa.binary())),
        ("zeros", pa.list_(pa.int64())),
    ]
)
_STORE = (
    "task int, shard int, n_ids long, doc_ids array<long>, lengths array<long>, "
    "planes array<binary>, ranks array<binary>, zeros array<long>"
)


def _shards(path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard = TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        size = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate([h[2] for h in held]))
            row = {
                "task": task,
                "shard": shard,
                "n_ids": matrix.size,
                "doc_ids": [d for h in held for d in h[0]],
                "lengths": np.concatenate([h[1] for h in held]),
                "planes": [p.tobytes() for p in matrix.planes],
                "ranks": [r.tobytes() for r in matrix.ranks],
                "zeros": matrix.zeros,
            }
            return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

        for batch in batches:
            for chunk in byte_slices(batch, "text", CHUNK):
                ids, counts = encoder(path).encode(chunk.column("text").cast(pa.binary()).to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((chunk.column("doc_id").to_pylist(), counts + 1, ids))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield close()
                    held, size, shard = [], 0, shard + 1
        if held:
            yield close()

    return write


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode whole texts, end each with ``end_id``, and write the shards to a new folder.

    Only ``doc_id`` and ``text`` are read.  A null or empty text becomes the
    end id alone.  Shards are ordered by ``task`` and ``shard``; rows that
    repeat a ``doc_id`` are stored one after the other.
    """
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shards(tokenizer, end_id), _STORE)
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "zstd")
        .parquet(path)
    )


def shard_matrix(row: dict) -> WaveletMatrix:
    """The searchable ids of one shard row."""
    return WaveletMatrix(
        row["n_ids"],
        [np.frombuffer(p, dtype=np.uint8) for p in row["planes"]],
        [np.frombuffer(r, dtype=np.uint32) for r in row["ranks"]],
        list(row["zeros"]),
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            raw = shard_matrix(row).decode().astype("<u4").tobytes()
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            sums = [
                zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip((ends - lengths).tolist(), ends.tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["before"] + ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """What a store holds of each document: ``start``, ``n_tokens`` and the ``ids_crc32`` of its decoded ids.

    ``start`` counts the ids of all documents before it.
    """
    shards = spark.read.schema(_STORE).parquet(path)
    order = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row for each shard of millions of ids.
    before = shards.select("task", "shard", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    return shards.join(before, ["task", "shard"]).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _token_counts(token: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shard_matrix(row).count(token) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["n"])

    return count


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often a token id occurs in a store, from the rank tables alone."""
    counts = spark.read.schema(_STORE).parquet(path).mapInArrow(_token_counts(token), "n long")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store and return what is read back for each document."""
    path = join_path(new_run_dir(spark, "token_store"), "shards")
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return stored_documents(spark, path)
