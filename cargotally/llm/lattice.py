"""Near-duplicate vectors by lattice hashing: each table projects the vectors to eight
dimensions and files them under the nearest points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, stored
from cargotally.llm.components import component_roots, spanning_links

MIN_COSINE = 0.9
TABLES = 6
#: Cells a vector is filed under in each table: its own and the nearest others.
CELLS = 4
#: Length of a unit vector's projection, about, in units of the lattice; smaller makes larger
#: cells.  As set, over 0.94 of the pairs at cosine 0.9 meet, and nearly all closer ones.
SCALE = 2.5
#: Vectors of a cell compared at a time; fuller cells are split into blocks.
BLOCK = 1500


@lru_cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead to the neighbouring cells."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: the nearer of the nearest point with whole
    coordinates of even sum and the nearest such point moved by one half."""

    def even(x: np.ndarray) -> np.ndarray:
        rounded = np.round(x)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(x - rounded)[odd].argmax(axis=1)
        rounded[odd, worst] += np.where(x[odd, worst] >= rounded[odd, worst], 1, -1)
        return rounded

    whole, half = even(points), even(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def cells_of(units: np.ndarray, tables: int = TABLES, cells: int = CELLS, scale: float = SCALE) -> np.ndarray:
    """Keys of the cells of unit vectors: one row each, ``cells`` keys for each table."""
    n, size = units.shape
    draw = np.random.default_rng([8, size])
    mix = draw.integers(1, 1 << 63, size=8, dtype=np.uint64) | np.uint64(1)
    apart = int(draw.integers(1, 1 << 63))
    keys = np.empty((n, tables, cells), dtype=np.uint64)
    for t in range(tables):
        placed = units @ (draw.standard_normal((size, 8)) * scale / np.sqrt(8))
        own = nearest_points(placed)
        closest = np.argsort(-(placed - own) @ neighbours().T, axis=1, kind="stable")[:, : cells - 1]
        points = np.concatenate([own[:, None], own[:, None] + neighbours()[closest]], axis=1)
        doubled = np.round(2 * points).astype(np.int64).view(np.uint64)
        keys[:, t] = (doubled * mix).sum(axis=2, dtype=np.uint64) + np.uint64((t + 1) * apart % (1 << 64))
    return keys.view(np.int64)


def units_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    values = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _filed(tables: int, cells: int, scale: float):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                keys = cells_of(units_of(rows["embedding"]), tables, cells, scale).reshape(len(rows), -1)
                wide = rows.take(pa.array(np.repeat(np.arange(len(rows)), keys.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *wide.columns], ["cell", *wide.schema.names])

    return file


def _linked(min_cosine: float, tables: int, cells: int, scale: float):
    """Links within each cell, or between two of its blocks; rows come sorted by cell and block
    pair."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copies, parts, cell, low, high = (rows[c].to_numpy() for c in ("node", "copies", "part", "cell", "low", "high"))
        units = units_of(rows["embedding"].combine_chunks())
        keys = cells_of(units, tables, cells, scale)
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)]))
        links, forest = np.zeros(len(ids), dtype=np.int64), [(ids[:0], ids[:0])]
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            if end - start < 2:
                continue
            left, right = (start + np.flatnonzero(parts[start:end] == side[start]) for side in (low, high))
            for at in range(0, len(left), 256):
                near = left[at : at + 256]
                i, j = np.nonzero(units[near] @ units[right].T >= min_cosine)
                i, j = near[i], right[j]
                if low[start] == high[start]:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                # Two vectors can meet in several cells; the one with the smallest key counts them.
                first = np.ones(len(i), dtype=bool)
                for t in range(tables):
                    for a, b in product(range(cells), repeat=2):
                        first &= (keys[i, t, a] != keys[j, t, b]) | (keys[i, t, a] >= cell[start])
                i, j = i[first], j[first]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                forest.append(spanning_links(ids[i], ids[j]))
        node, other = (np.concatenate(x) for x in zip(*forest, strict=True))
        found = links > 0
        names = ["node", "links", "other"]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.nulls(int(found.sum()), pa.int64())], names)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.zeros(len(node), dtype=np.int64)), pa.array(other)], names)

    def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            key = np.stack([held[c].to_numpy() for c in ("cell", "low", "high")])
            more = np.flatnonzero((key != key[:, -1:]).any(axis=0))
            if len(more):
                yield from by_length(held.slice(0, more[-1] + 1))
                held = held.slice(more[-1] + 1)
        if held is not None:
            yield from by_length(held)

    def by_length(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths = rows["embedding"].combine_chunks().value_lengths().to_numpy()
        for length in np.unique(lengths):
            yield from compare(rows.filter(pa.array(lengths == length)))

    return whole_cells


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, cells: int = CELLS, scale: float = SCALE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id, n_links,
    component_id, kept``.

    ``n_links`` counts the other vectors found with a cosine of ``min_cosine`` or more, copies
    included; ``component_id`` is the smallest vec_id reachable by links; ``kept`` marks the
    vector that stands for its component.  Vectors that are NULL, empty or zero, or hold a
    NULL or a non-finite component, link with nothing; nor do vectors of different lengths.
    Equal vectors are compared once.  Rows with one vec_id are judged one by one.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"), F.xxhash64("embedding").alias("node"))
    distinct = rows.where("usable").groupBy("node", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = stored(distinct, "distinct-vectors")
    kind = distinct.schema["embedding"].dataType.simpleString()
    filed = distinct.select("node", "copies", "embedding").mapInArrow(_filed(tables, cells, scale), f"cell long, node long, copies long, embedding {kind}")
    full = filed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    placed = filed.join(full, "cell", "left").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = placed.select("cell", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "node", "copies", "embedding")
    together = blocks.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    found = together.mapInArrow(_linked(min_cosine, tables, cells, scale), "node long, links long, other long")
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(found.where("other is not null").select("node", "other"))
    classes = distinct.select("node", "copies", "least").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = stored(classes, "vector-classes")
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    by_node = classes.join(named, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.where("usable").select("vec_id", "node").join(by_node, "node").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector of the table ``embeddings``."""
    return vector_groups(corpus_table(spark, tables_dir, "embeddings"))
