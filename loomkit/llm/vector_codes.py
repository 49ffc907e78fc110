"""Compress embeddings to one short code for each part of the vector.

Vectors are turned into integers and cut into parts.  Each part position has a
codebook, which rounds of assignment and averaging fit to all vectors.  Every
distance is exact: integers are split into limbs, so small that float64 matrix
products of them never round, and the products are put together again as
64-bit integers.  The result is therefore the same on any machine and in any
partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.shared_tables import stored
from loomkit.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Bits of a limb: products of two limbs, summed over up to 2**29 components, stay below 2**53.
LIMB_BITS = 12
# Largest integer component; squared distances of up to 2048 components then fit into 64 bits.
LARGEST = 1 << 25
# Vectors whose distances are computed at a time.
BLOCK = 4096
# Copies of each label's total, so that no task has to join all rows of a frequent label.
SPREAD = 32


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer vectors as packed 32-bit numbers, without the vectors that can't be coded."""
    for batch in batches:
        batch = batch.filter(batch.column("embedding").is_valid())
        column = batch.column("embedding")
        ends = np.cumsum(pc.list_value_length(column).to_numpy(), dtype=np.int64)
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))[np.concatenate(([0], ends))]
        scaled = np.clip(np.nan_to_num(values) * SCALE, -LARGEST, LARGEST)
        data = np.floor(scaled).astype("<i4").tobytes()
        offsets = np.concatenate(([0], 4 * ends)).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        rows = pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), packed], names=["vec_id", "label", "vector"]
        )
        yield rows.filter(pa.array(np.diff(bad) == 0))


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i4").reshape(len(vectors), -1).astype(np.int64)


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Signed limbs, lowest first, as exact float64 numbers; leading zero limbs are left out."""
    half, limbs = 1 << (LIMB_BITS - 1), []
    while values.any() or not limbs:
        low = ((values + half) & ((1 << LIMB_BITS) - 1)) - half
        limbs.append(low.astype(np.float64))
        values = (values - low) >> LIMB_BITS
    return limbs


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot product of every row of ``left`` with every row of ``right``, exactly, from float64 matrix products."""
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    columns = _limbs(right)
    for i, rows in enumerate(_limbs(left)):
        for j, others in enumerate(columns):
            total += (rows @ others.T).astype(np.int64) << LIMB_BITS * (i + j)
    return total


def nearest_entries(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each vector's nearest entry; the first of equally near ones."""
    distances = (codebook**2).sum(axis=1) - 2 * exact_products(vectors, codebook)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest] + (vectors**2).sum(axis=1)


def _parts(size: int) -> list[slice]:
    """The parts of a vector, of equal length where its length allows that."""
    return [slice(a, b) for a, b in pairwise(size * i // PARTS for i in range(PARTS + 1))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            yield rows, _matrix(rows.column("vector").to_pylist())


def _sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's number of vectors for each entry (place -1) and their sums by place in the vector."""
    entries, size = codebooks.shape
    parts = _parts(size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, entries), dtype=np.int64)
        sums = np.zeros((entries, size), dtype=np.int64)
        for _, vectors in _blocks(batches):
            for number, part in enumerate(parts):
                nearest, _ = nearest_entries(vectors[:, part], codebooks[:, part])
                counts[number] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[:, part], nearest, vectors[:, part])
        for number, part in enumerate(parts):
            for entry in np.flatnonzero(counts[number]).tolist():
                values = [counts[number, entry], *sums[entry, part]]
                places = np.arange(-1, part.stop - part.start)
                columns = [np.full(len(values), number), np.full(len(values), entry), places, np.array(values)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["part", "entry", "place", "value"])

    return add_up


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace every entry by the rounded-down mean of its parts; an unused one stays."""
    sums = (
        vectors.select("vector")
        .mapInArrow(_sums(codebooks), "part long, entry long, place long, value long")
        .groupBy("part", "entry", "place")
        .agg(F.sum("value").alias("value"))
    )
    # One row for each number in the codebooks, whatever the number of vectors.
    found = {(r.part, r.entry, r.place): r.value for r in sums.collect()}
    new = codebooks.copy()
    parts = _parts(codebooks.shape[1])
    for (part, entry, place), value in found.items():
        if place >= 0:
            new[entry, parts[part].start + place] = value // found[part, entry, -1]
    return new


def _codes(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    parts = _parts(codebooks.shape[1])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _blocks(batches):
            found = [nearest_entries(vectors[:, part], codebooks[:, part]) for part in parts]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            columns = [rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return code


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place, joined by commas."""
    numbers = (n for part in _parts(codebooks.shape[1]) for n in codebooks[:, part].ravel().tolist())
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def fit_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks of all part positions side by side, one row for each entry, fitted to all integer vectors."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    codebooks = _matrix([bytes(r.vector) for r in first]) if first else np.zeros((0, PARTS), dtype=np.int64)
    for _ in range(ROUNDS if first else 0):
        codebooks = _next_codebooks(vectors, codebooks)
    return codebooks


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """Per vector: ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    A component ``x`` counts as ``floor(4096 * x)``, at most 2**25 in size.
    The code has two hex digits for each of 8 parts, the number of the nearest
    of 16 entries.  ``error`` is the squared distance to the coded vector and
    ``label_error`` its sum over all vectors with the same label; null labels
    count as equal.  Vectors that are null or hold null or non-finite
    components are left out, and so are vectors that differ in length from the
    one with the smallest ``vec_id``.  Repeated rows are coded one by one.
    Other columns than ``vec_id``, ``embedding`` and ``label`` are ignored.
    """
    label = embeddings.schema["label"].dataType.simpleString()
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = stored(
        embeddings.select("vec_id", "label", "embedding").mapInArrow(
            _integers, f"vec_id {id_type}, label {label}, vector binary"
        ),
        "integer_vectors",
    )
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.length("vector")).first()
    vectors = vectors.where(F.length("vector") == (first[0] if first else 0))
    codebooks = fit_codebooks(vectors)
    coded = stored(
        vectors.mapInArrow(_codes(codebooks), f"vec_id {id_type}, label {label}, code string, error long"),
        "vector_codes",
    ).withColumn("copy", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SPREAD)))
    totals = (
        coded.groupBy("label")
        .agg(F.sum("error").alias("label_error"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    )
    same = coded["label"].eqNullSafe(totals["label"]) & (coded["copy"] == totals["copy"])
    return coded.join(totals, same).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
