"""Remove passages that already occur earlier in the corpus.

A passage is a window of ``WINDOW`` words.  Consecutive windows that share a
minimiser, the smallest hash of a few neighbouring words inside the window,
travel together as one packed string to the minimiser's bucket.  Equal windows
have equal minimisers, so each bucket can sort its own windows and tell which
of them occurred earlier, in a smaller document or further up in the same one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.batches import byte_slices, freeing, sorted_groups, spans
from loomkit.llm.shared_tables import stored
from loomkit.llm.word_hashes import WordRuns, byte_hashes, sliding_min
from loomkit.sources.tables import read_table

WINDOW = 20
MINIMISER = 4
# Bytes of text that a task packs at a time.
CHUNK = 1 << 20
# Windows whose text is copied at a time to compare them.
STRETCHES = 1 << 14
# Buckets for each shuffle partition; more of them spread more evenly.
BUCKETS = 4

_PACKED = "bucket int, passages binary, documents binary, starts binary, windows binary"


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cryptographic hash of every stretch of the data, as two columns."""
    parts = [np.zeros((0, 2), dtype=np.uint64)]
    for at in range(0, len(starts), STRETCHES):
        some = slice(at, at + STRETCHES)
        parts.append(byte_hashes([data[s:e] for s, e in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]))
    return np.concatenate(parts)


def _later(
    documents: np.ndarray, starts: np.ndarray, hashes: np.ndarray, digests: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Mark the windows whose words also start earlier.

    Only windows with equal hashes are compared, by the ``digests`` of their
    text; these are asked for once, for windows in ascending order.
    """
    order = np.argsort(hashes)
    repeated = np.zeros(len(order), dtype=bool)
    same = hashes[order][1:] == hashes[order][:-1]
    repeated[1:] |= same
    repeated[:-1] |= same
    at = np.sort(order[repeated])
    out = np.zeros(len(hashes), dtype=bool)
    if len(at):
        first, second = digests(at).T
        order = np.lexsort((starts[at], documents[at], second, first))
        at, first, second = at[order], first[order], second[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        lead = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
        out[at] = (documents[lead] != documents[at]) | (starts[lead] != starts[at])
    return out


def _runs(documents: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first window and number of windows of every run of consecutive windows."""
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (documents[1:] != documents[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return at, np.diff(np.append(at, len(starts)))


def _row(bucket: int, passages: bytes | None, *columns: np.ndarray) -> tuple:
    return (bucket, passages, *(c.astype(np.int64).tobytes() for c in columns))


def _pack_chunk(ids: np.ndarray, texts: list[bytes | None], buckets: int) -> Iterator[tuple]:
    """Rows for the buckets, each with the packed passages of one bucket, and one row of windows settled here.

    Of windows that repeat within the chunk only the earliest travels; the
    others are settled at once, which also thins out very common passages.
    """
    order = np.argsort(ids, kind="stable")
    ids, cleaned, counts = ids[order], [], []
    for i in order.tolist():
        own = (texts[i] or b"").split()
        counts.append(len(own))
        if own:
            cleaned.append(b" ".join(own))
    counts = np.array(counts, dtype=np.int64)
    windows = np.maximum(counts - WINDOW + 1, 0)
    at = spans(np.cumsum(counts) - counts, windows)
    if not len(at):
        return
    data = b" ".join(cleaned)
    words = WordRuns(data)
    documents, starts = np.repeat(ids, windows), spans(np.zeros_like(windows), windows)
    byte_from, byte_to = words.starts[at], words.ends[at + WINDOW - 1]
    low = sliding_min(words.window_hashes(MINIMISER), WINDOW - MINIMISER + 1)[at]
    done = _later(
        documents, starts, words.window_hashes(WINDOW)[at], lambda w: _digests(data, byte_from[w], byte_to[w])
    )
    if done.any():
        at, length = _runs(documents[done], starts[done])
        yield _row(int(ids[0]) % buckets, None, documents[done][at], starts[done][at], length)
    kept = np.flatnonzero(~done)
    documents, starts, low = documents[kept], starts[kept], low[kept]
    new = np.ones(len(kept), dtype=bool)
    new[1:] = (documents[1:] != documents[:-1]) | (starts[1:] != starts[:-1] + 1) | (low[1:] != low[:-1])
    at = np.flatnonzero(new)
    windows = np.diff(np.append(at, len(kept)))
    bucket = (low[at] % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    at, windows, bucket = at[by_bucket], windows[by_bucket], bucket[by_bucket]
    pieces = [
        data[s:e]
        for s, e in zip(byte_from[kept[at]].tolist(), byte_to[kept[at + windows - 1]].tolist(), strict=True)
    ]
    packer = zstandard.ZstdCompressor(level=1)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for s, e in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        passages = packer.compress(b"\n".join(pieces[s:e]))
        yield _row(int(bucket[s]), passages, documents[at[s:e]], starts[at[s:e]], windows[s:e])


def _packed_passages(buckets: int):
    schema = pa.schema(
        [("bucket", pa.int32()), *((n, pa.binary()) for n in ("passages", "documents", "starts", "windows"))]
    )

    @freeing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in byte_slices(batch, "text", CHUNK):
                texts = chunk.column("text").cast(pa.binary()).to_pylist()
                rows = list(_pack_chunk(chunk.column("doc_id").to_numpy(), texts, buckets))
                columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    return pack


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64)


@freeing
def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of one bucket after the other and return the runs that occurred earlier."""

    def result(documents: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(documents), pa.array(starts), pa.array(starts + windows + WINDOW - 1)],
            names=["doc_id", "start", "end"],
        )

    reader = zstandard.ZstdDecompressor()
    for _, rows in sorted_groups(batches, ["bucket"]):
        settled = rows.filter(rows.column("passages").is_null())
        if settled.num_rows:
            yield result(*(_numbers(settled.column(n)) for n in ("documents", "starts", "windows")))
        rows = rows.filter(rows.column("passages").is_valid())
        if not rows.num_rows:
            continue
        windows = _numbers(rows.column("windows"))
        documents = np.repeat(_numbers(rows.column("documents")), windows)
        starts = spans(_numbers(rows.column("starts")), windows)
        packed = rows.column("passages").to_pylist()
        hashes, byte_from, byte_to, ends = [], [], [], [0]
        # One packed string at a time: the bucket's whole text is never held.
        for passages, counts in zip(packed, rows.column("windows").to_pylist(), strict=True):
            counts = np.frombuffer(counts, dtype=np.int64)
            words = WordRuns(reader.decompress(passages))
            length = counts + WINDOW - 1
            at = spans(np.cumsum(length) - length, counts)
            hashes.append(words.window_hashes(WINDOW)[at])
            byte_from.append(words.starts[at])
            byte_to.append(words.ends[at + WINDOW - 1])
            ends.append(ends[-1] + len(at))

        def digests(at: np.ndarray) -> np.ndarray:
            parts = []
            for i, (s, e) in enumerate(pairwise(np.searchsorted(at, ends).tolist())):
                if s < e:
                    own = at[s:e] - ends[i]
                    parts.append(_digests(reader.decompress(packed[i]), byte_from[i][own], byte_to[i][own]))
            return np.concatenate(parts)

        later = _later(documents, starts, np.concatenate(hashes), digests)
        documents, starts = documents[later], starts[later]
        order = np.lexsort((starts, documents))
        documents, starts = documents[order], starts[order]
        first, length = _runs(documents, starts)
        yield result(documents[first], starts[first], length)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Word ranges ``[start, end)`` of documents that are covered by windows which occur earlier; ranges may overlap.

    An occurrence is earlier in a document with a smaller ``doc_id``, or
    further up in the same document.
    """
    spark = documents.sparkSession
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        documents.select("doc_id", "text")
        .where("doc_id is not null")
        .mapInArrow(_packed_passages(buckets), _PACKED)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_repeated_runs, "doc_id long, start long, end long")
    )


@freeing
def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(byte_slices(b, "text", CHUNK) for b in batches):
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
        for text, runs in zip(
            batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist(), strict=True
        ):
            words = (text or b"").split()
            kept, at = [], 0
            for run in sorted(runs or (), key=lambda r: r["start"]):
                kept += words[at : max(at, run["start"])]
                at = max(at, run["end"])
            kept += words[at:]
            joined = b" ".join(kept)
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept_sha256"].append(hashlib.sha256(joined).hexdigest())
            out["kept_text"].append(joined if len(kept) < len(words) else None)
        arrays = [
            pa.array(out["n_words"], pa.int64()),
            pa.array(out["n_removed"], pa.int64()),
            pa.array(out["kept_sha256"], pa.string()),
            pa.array(out["kept_text"], pa.binary()).cast(pa.string()),
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *out])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``.

    Every word covered by a window of 20 words that occurs earlier is removed;
    windows are judged on the input, not on what is left.  ``kept_text`` holds
    the kept words joined by spaces, and is null where nothing was removed;
    ``kept_sha256`` is the digest of the kept words in either case.  Only
    ``doc_id`` and ``text`` are read.  Null, empty and short texts keep all
    their words, and so do texts without a ``doc_id``, which are never compared.  Of rows that repeat a ``doc_id`` with equal texts none counts
    as earlier than the other.
    """
    runs = repeated_runs(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return (
        documents.select("doc_id", "text")
        .join(stored(runs, "repeated_runs"), "doc_id", "left")
        .mapInArrow(
            _without_runs, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
        )
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words kept."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def first_occurrences(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out; a document of which nothing is left goes."""
    shortened = remove_repeated_passages(documents).where("kept_text is not null").select("doc_id", "kept_text")
    shortened = stored(shortened, "shortened_texts")
    text = F.coalesce(shortened["kept_text"], documents["text"])
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return (
        documents.join(shortened, documents["doc_id"] == shortened["doc_id"], "left")
        .where(shortened["kept_text"].isNull() | (shortened["kept_text"] != ""))
        .select([new[c].alias(c) if c in new else documents[c] for c in documents.columns])
    )
