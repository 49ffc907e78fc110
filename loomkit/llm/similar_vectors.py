"""Group embeddings that point in nearly the same direction.

Vectors are dealt to shards, each of which builds a navigable small-world
graph of its own.  Every vector then searches every shard.  A search whose beam
is full of linked vectors is repeated with a wider one, and a shard whose graph
misses links in an audit against full comparison widens all its beams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.batches import sorted_groups
from loomkit.llm.components import connected_components
from loomkit.llm.shared_tables import stored
from loomkit.llm.small_world import SmallWorld
from loomkit.sources.tables import read_table

COSINE = 0.9
# Fewest graphs that the vectors are dealt to, and bytes of vectors in each; a graph must fit into a task's memory.
SHARDS = 8
SHARD_BYTES = 64 << 20
BEAM = 32
# Queries of each audit, and the share of their links that it must find.
AUDIT = 512
RECALL = 0.99
# Rounding of the search's single precision; links are decided in double precision.
_MARGIN = 1e-4


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision, each with a name that exact copies share."""
    for batch in batches:
        ids, names, units, sizes = [], [], [], []
        for vec_id, values in zip(
            batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True
        ):
            vector = np.array([np.nan if v is None else v for v in values or ()], dtype=np.float64)
            largest = np.abs(vector).max(initial=0)
            if np.isfinite(largest) and largest > 0:
                vector = vector / largest
                unit = (vector / np.linalg.norm(vector)).tobytes()
                ids.append(vec_id)
                names.append(hashlib.blake2b(unit, digest_size=16).digest())
                units.append(unit)
                sizes.append(len(vector))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(names, pa.binary()), pa.array(units, pa.binary())]
            + [pa.array(sizes, pa.int32())],
            names=["vec_id", "name", "unit", "size"],
        )


def _matrix(rows: pa.Table) -> np.ndarray:
    raw = rows.column("unit").to_pylist()
    return np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1)


def _found(graph: SmallWorld, units: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and node with a cosine of at least ``COSINE``."""
    at, pairs = np.arange(len(queries)), []
    while len(at):
        nodes, close = graph.search(queries[at], beam)
        full = (close[:, -1] >= COSINE - _MARGIN) & (beam < len(units))
        row, column = np.nonzero((close >= COSINE - _MARGIN) & ~full[:, None])
        row, node = at[row], nodes[row, column]
        exact = np.einsum("nd,nd->n", queries[row], units[node]) >= COSINE
        pairs.append((row[exact], node[exact]))
        at, beam = at[full], beam * 2
    return tuple(np.concatenate(p) for p in zip(*pairs, strict=True)) if pairs else (at, at)


def _moved(units: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Each vector turned in a random direction, but no further than a link reaches."""
    aside = rng.normal(size=units.shape)
    aside -= np.einsum("nd,nd->n", aside, units)[:, None] * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = rng.uniform(COSINE, 1, (len(units), 1))
    return cosine * units + np.sqrt(1 - cosine**2) * aside


def _audited_beam(graph: SmallWorld, units: np.ndarray) -> int:
    """The narrowest beam that finds the links of a sample of the shard's own vectors.

    A vector's match with itself doesn't count.  As the sample may hold few
    links, or none, its vectors are also moved a little: each moved one has a
    link with the vector that it came from.
    """
    rng = np.random.default_rng(7)
    sample = rng.permutation(len(units))[:AUDIT]
    beam = BEAM
    for queries, same in ((units[sample], sample), (_moved(units[sample], rng), np.full(len(sample), -1))):
        links = sum(
            np.count_nonzero(queries @ units[s : s + 65536].T >= COSINE) for s in range(0, len(units), 65536)
        ) - np.count_nonzero(same >= 0)
        # One missed link says little about the others.
        allowed = max(1, (1 - RECALL) * links)
        while beam < len(units):
            row, node = _found(graph, units, queries, beam)
            if links - np.count_nonzero(node != same[row]) <= allowed:
                break
            beam *= 2
    return beam


def _lowest(count: int, ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id of each node's component."""
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        if np.array_equal(new, low):
            return low
        low = new


def _shard_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of all vectors into one shard: how many, and the shard's components that they lead to.

    The shard's own vectors come first; they make up the graph.
    """
    own: list[pa.Table] = []
    graph = units = ids = copies = low = None
    shard, beam = None, BEAM
    for (group, member), rows in _blocks(batches):
        if group != shard:
            own, graph, shard = [], None, group
        if member == 0:
            own.append(rows)
            continue
        if graph is None and own:
            table = pa.concat_tables(own)
            units, ids = _matrix(table), table.column("vec_id").to_numpy()
            copies = table.column("copies").to_numpy()
            graph = SmallWorld(units)
            beam = _audited_beam(graph, units)
            parts = [_found(graph, units, units[s : s + 1024], beam) for s in range(0, len(units), 1024)]
            a = np.concatenate([p[0] + 1024 * i for i, p in enumerate(parts)])
            low = _lowest(len(ids), ids, a, np.concatenate([p[1] for p in parts]))
            # A link that only one end's search finds must still join both ends.
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(low), pa.array(np.zeros(len(ids), dtype=np.int64))], names=["a", "b", "links"]
            )
        if graph is None:
            continue
        queries, names = _matrix(rows), rows.column("vec_id").to_numpy()
        row, node = _found(graph, units, queries, beam)
        row, node = row[ids[node] != names[row]], node[ids[node] != names[row]]
        links = np.bincount(row, weights=copies[node], minlength=len(names)).astype(np.int64)
        roots = np.unique(np.stack([row, low[node]]), axis=1)
        first = np.diff(roots[0], prepend=-1) != 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[roots[0]]), pa.array(roots[1]), pa.array(np.where(first, links[roots[0]], 0))],
            names=["a", "b", "links"],
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """Rows of equal shard and role, up to a batch at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from sorted_groups(iter([batch.slice(start, 1024)]), ["shard", "role"])


def similar_vector_groups(embeddings: DataFrame, shards: int | None = None) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of at least 0.9.  ``n_links`` counts the other
    vectors linked directly, exact copies included; ``component_id`` is the
    smallest ``vec_id`` reachable by links; ``kept`` marks the vector that
    names its component.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, and vectors of different lengths
    never link.  Other columns are ignored.  The number of ``shards``, each
    searched in a task of its own, follows the size of the table unless it is given.
    """
    units = stored(
        embeddings.select("vec_id", "embedding").mapInArrow(
            _units, "vec_id long, name binary, unit binary, size int"
        ),
        "unit_vectors",
    )
    classes = units.groupBy("name").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = units.join(classes, ["name", "vec_id"]).dropDuplicates(["vec_id"])
    if shards is None:
        size = distinct.agg(F.sum(F.octet_length("unit"))).first()[0] or 0
        shards = max(SHARDS, -(-size // SHARD_BYTES))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    # In each shard its own vectors come first, to build the graph (role 0); then all vectors search it (role 1).
    searches = distinct.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("at"), F.lit(1).alias("role")
    )
    members = distinct.select("*", home.alias("at"), F.lit(0).alias("role"))
    links = stored(
        searches.unionAll(members)
        .select(F.concat_ws("/", "size", "at").alias("shard"), "role", "vec_id", "unit", "copies")
        .repartition(4 * shards, "shard")
        .sortWithinPartitions("shard", "role", F.xxhash64("vec_id", F.lit(1)))
        .mapInArrow(_shard_links, "a long, b long, links long"),
        "vector_links",
    )
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("id", "vec_id")
    named = (
        classes.join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "name",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    grouped = units.select("vec_id", "name").join(named, "name").drop("name").distinct()
    return (
        embeddings.select("vec_id")
        .join(grouped, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))
