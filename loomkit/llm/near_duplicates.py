"""Group documents whose sets of word shingles are nearly equal.

Documents are compared inside tiles.  A tile holds documents of similar set
size that share one of their smallest shingle hashes.  Inside it, hashed
bitmaps bound the overlap of two sets from above, so most pairs are refused by
counting bits.  What remains falls into small blocks, in which the sorted
shingle arrays are intersected exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.batches import byte_slices, freeing, sorted_groups
from loomkit.llm.components import connected_components
from loomkit.llm.shared_tables import stored, without_documents
from loomkit.llm.word_hashes import Words, mix, split_words
from loomkit.sources.tables import read_table

SHINGLE = 5
# Two sets link when SHARE[1] * intersection >= SHARE[0] * union, a similarity of 0.75.
SHARE = (75, 100)
# Two sets of this similarity have none of their KEYS smallest hashes in common in one of 4**KEYS cases.
KEYS = 16
# Larger groups are compared as pairs of parts of this size, each pair in a task of its own.
PART = 4096
# Bytes of text whose shingles are hashed at a time.
BLOCK = 1 << 18

_BAND = math.log(SHARE[1] / SHARE[0])


def _shingles(words: Words, hashes: np.ndarray, index: int, first: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a text of fewer than ``SHINGLE`` words is one shingle."""
    count = int(words.counts[index])
    if count >= SHINGLE:
        return np.unique(hashes[first : first + count - SHINGLE + 1])
    if count:
        return words.range_hash(first, count)
    return np.zeros(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of every text; A-Z count as a-z and words end at ASCII white space."""
    for block in byte_slices(pa.record_batch([texts], names=["text"]), "text", BLOCK):
        words = split_words(block.column("text").cast(pa.binary()).to_pylist(), lower=True)
        hashes = words.window_hashes(SHINGLE)
        for index, first in enumerate(words.first.tolist()):
            yield _shingles(words, hashes, index, first)


def _bitmap(shingles: np.ndarray) -> bytes:
    """Hashed bitmap with about two bits a shingle; its width is a power of two."""
    width = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[(shingles >> np.uint64(20)).astype(np.int64) & (width - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _tiles(shingles: np.ndarray) -> np.ndarray:
    """Tiles of a set: each of its smallest hashes, in the set's size band and the next larger one.

    Sets that link differ in size by a factor of at most 4/3, which is one band.
    """
    band = int(math.log(len(shingles)) / _BAND)
    keys = shingles[:KEYS]
    return np.concatenate([mix(keys + np.uint64(b)) for b in (band, band + 1)]).view(np.int64)


@freeing
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, bitmaps, tiles = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            some = len(shingles) > 0
            sizes.append(len(shingles))
            names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
            bitmaps.append(_bitmap(shingles) if some else None)
            tiles.append(_tiles(shingles) if some else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(names, pa.binary()),
                pa.array(bitmaps, pa.binary()),
                pa.array(tiles, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_name", "bitmap", "tiles"],
        )


def _in_parts(members: DataFrame, group: str) -> DataFrame:
    """Deal each group's members out to pairs of parts, so that every two members meet and no task gets a large group."""
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / PART).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least("own", other) * F.col("parts") + F.greatest("own", other),
    )
    return (
        members.join(sizes, group)
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("part", F.explode(pairs))
        .drop("members", "parts", "own")
    )


def _spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that hold each component together; ``linked(i, others)`` tells which of the others i links with.

    A member that was reached is never compared with another reached one.
    """
    links: list[tuple[int, int]] = []
    waiting = np.arange(count)
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            hit = linked(one, waiting)
            reached = waiting[hit].tolist()
            links += [(one, other) for other in reached]
            queue += reached
            waiting = waiting[~hit]
    return links


def _similar(shared: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    return SHARE[1] * shared >= SHARE[0] * (one + others - shared)


def _bounded_overlap(sizes: np.ndarray, bitmaps: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Test whether two sets may link: a bit set on one side only stands for a shingle that isn't shared."""
    width = min(map(len, bitmaps))
    folded = np.stack(
        [np.bitwise_or.reduce(np.frombuffer(b, dtype=np.uint64).reshape(-1, width // 8), axis=0) for b in bitmaps]
    )

    def may_link(one: int, others: np.ndarray) -> np.ndarray:
        mine, theirs = folded[one], folded[others]
        only_mine = np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64)
        only_theirs = np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64)
        shared = np.minimum(sizes[one] - only_mine, sizes[others] - only_theirs)
        return _similar(shared, sizes[one], sizes[others])

    return may_link


def _exact_overlap(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = np.array([len(s) for s in sets])
    may_link = _bounded_overlap(sizes, [_bitmap(s) for s in sets])

    def links(one: int, others: np.ndarray) -> np.ndarray:
        hit = may_link(one, others)
        for at in np.flatnonzero(hit):
            other = sets[others[at]]
            places = np.searchsorted(sets[one], other)
            places[places == len(sets[one])] = 0
            shared = np.count_nonzero(sets[one][places] == other)
            hit[at] = _similar(shared, len(sets[one]), len(other))
        return hit

    return links


def _links(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    pairs = np.array(_spanning_links(len(ids), linked), dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])


@freeing
def _possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in sorted_groups(batches, ["tile", "part"]):
        sizes = rows.column("n_shingles").to_numpy()
        yield _links(rows.column("doc_id").to_numpy(), _bounded_overlap(sizes, rows.column("bitmap").to_pylist()))


@freeing
def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in sorted_groups(batches, ["block", "part"]):
        sets = list(shingle_sets(rows.column("text").combine_chunks()))
        yield _links(rows.column("doc_id").to_numpy(), _exact_overlap(sets))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, the size of its shingle set, and ``component_id``.

    Documents link at a Jaccard similarity of at least 0.75 between their sets
    of distinct five-word shingles; a component is named by its smallest
    ``doc_id``.  Only ``doc_id`` and ``text`` are read.  Documents without
    words, or without text, have an empty set and stay alone.  Of rows
    that repeat a ``doc_id`` with different texts, one, always the same, is
    compared for all of them.
    """
    texts = documents.select("doc_id", "text")
    described = stored(
        texts.mapInArrow(
            _describe, "doc_id long, n_shingles long, set_name binary, bitmap binary, tiles array<long>"
        ),
        "shingle_sets",
    )
    # Equal sets are one class, compared through its smallest document.
    classes = described.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("doc_id"))
    columns = ("n_shingles", "bitmap", "tiles")
    distinct = (
        described.join(classes, ["set_name", "doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(*(F.min_by(c, "set_name").alias(c) for c in columns))
    )

    members = distinct.select(F.explode("tiles").alias("tile"), "doc_id")
    shared = (
        members.groupBy("tile")
        .agg(F.count("*").alias("members"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("members > 1")
    )
    # Two documents alone in several tiles meet only once.
    tile = F.when(F.col("members") == 2, F.xxhash64("low", "high")).otherwise(F.col("tile"))
    members = members.join(shared, "tile").select(tile.alias("tile"), "doc_id").distinct()
    possible = (
        _in_parts(members, "tile")
        .join(distinct.select("doc_id", "n_shingles", "bitmap"), "doc_id")
        .repartition("tile", "part")
        .sortWithinPartitions("tile", "part")
        .mapInArrow(_possible_links, "a long, b long")
    )

    blocks = connected_components(possible).withColumnsRenamed({"id": "doc_id", "component": "block"})
    dealt = stored(_in_parts(blocks, "block"), "shingle_blocks")
    exact = (
        texts.join(dealt, "doc_id")
        .repartition("block", "part")
        .sortWithinPartitions("block", "part")
        .mapInArrow(_exact_links, "a long, b long")
    )
    found = connected_components(exact)
    named = classes.join(found, classes.doc_id == found.id, "left").select(
        "set_name", F.coalesce("component", "doc_id").alias("component")
    )
    return described.join(named, "set_name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, with all their columns."""
    copies = near_duplicate_groups(documents).where("component_id <> doc_id")
    return without_documents(documents, copies, "near_duplicates")
