"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after a learned rotation, several of them
side by side. A code that differs from a query's in fewer bits than it has
bytes shares at least one byte with it. So each block of vectors is indexed by
every byte of its codes, the query's bytes are probed, and all codes within
that radius are found. Queries with too few codes that near are searched with
a wider radius. What is found is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

_ONES = np.array([i.bit_count() for i in range(256)], dtype=np.uint8)


@dataclass
class Coder:
    """Turns vectors into codes: the signs of the centred vectors along all columns of ``axes``."""

    centre: np.ndarray
    axes: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.axes > 0, axis=1)


def fit_coder(sample: np.ndarray, bits: int = 256, rounds: int = 20, seed: int = 7) -> Coder:
    """Learns rotations that bring the sample's vectors close to the corners of a cube.

    Each rotation gives one bit per dimension; enough of them, from different
    random starts, fill ``bits``.
    """
    random = np.random.default_rng(seed)
    size = sample.shape[1]
    centre = sample.mean(axis=0)
    x, axes = sample - centre, []
    while sum(a.shape[1] for a in axes) < bits:
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
            turn = u @ v
        axes.append(turn)
    return Coder(centre, np.hstack(axes)[:, :bits])


class Block:
    """Some vectors with their codes and an index of the codes' bytes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder) -> None:
        self.ids, self.vectors, self.codes = ids, vectors, coder.codes(vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.edges = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(self.codes.T, self.order.T, strict=True)]

    def near(self, code: np.ndarray, most: int, wide: int) -> np.ndarray:
        """Rows within fewer bits than the code has bytes; if those are under ``most``, within ``wide`` bits.

        The wider radius allows each byte several bits, which nearly every
        row meets in some byte, so there all codes are compared. It grows
        until it holds twenty times ``most`` rows.
        """
        if not len(self.ids):
            return np.zeros(0, dtype=np.int64)
        shared = [o[e[byte] : e[byte + 1]] for byte, o, e in zip(code.tolist(), self.order.T, self.edges, strict=True)]
        rows = np.unique(np.concatenate(shared))
        rows = rows[_ONES[self.codes[rows] ^ code].sum(axis=1, dtype=np.int32) < len(code)]
        if len(rows) >= most:
            return rows
        apart = _ONES[self.codes ^ code].sum(axis=1, dtype=np.int32)
        held = min(20 * most, len(apart)) - 1
        return np.flatnonzero(apart <= max(wide, np.partition(apart, held)[held]))

    def search(self, query_id: int, query: np.ndarray, code: np.ndarray, most: int, wide: int) -> list[tuple]:
        rows = self.near(code, most + 1, wide)
        rows = rows[self.ids[rows] != query_id]
        far = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        return [(query_id, int(self.ids[rows[i]]), float(far[i])) for i in np.lexsort((self.ids[rows], far))[:most]]


def _packed(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Usable vectors in blocks: ids and values of many rows as two binary columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, flat = batch.column("vec_id").to_numpy(), batch.column("embedding").flatten()
                values = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), size)
                ok = np.isfinite(values).all(axis=1) & values.any(axis=1)
                yield pa.RecordBatch.from_pydict({f"{prefix}_ids": [ids[ok].tobytes()], f"{prefix}_values": [values[ok].tobytes()]})

    usable = vectors.where((F.size("embedding") == size) & ~F.exists("embedding", F.isnull))
    return usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(pack, f"{prefix}_ids binary, {prefix}_values binary")


def _unpacked(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype=np.int64)
    return ids, np.frombuffer(values, dtype=np.float64).reshape(len(ids), -1)


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 10, wide: int = 108, bits: int = 256, sample: int = 5000) -> DataFrame:
    """The ``most`` nearest vectors to each query: query_id, rank, vec_id, score.

    Both inputs hold vec_id and embedding. score is the Euclidean distance in
    double precision; equal distances rank by vec_id, and a query does not find
    its own id. Vectors that are null, zero, or hold null or non-finite parts
    take no part, nor do those whose length isn't the most common one. The
    rotations are learned from ``sample`` vectors; every vector is indexed and
    every block of vectors is searched for every block of queries.
    """
    result = "query_id long, vec_id long, score double"
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    chosen = _packed(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample), size, "x").collect()
    seen = [_unpacked(r.x_ids, r.x_values)[1] for r in chosen if r.x_ids]
    coder = fit_coder(np.vstack(seen) if seen else np.eye(size), bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["x_ids"] and row["q_ids"]:
                    block = Block(*_unpacked(row["x_ids"], row["x_values"]), coder)
                    ids, values = _unpacked(row["q_ids"], row["q_values"])
                    found = [r for i, q, c in zip(ids.tolist(), values, coder.codes(values), strict=True) for r in block.search(i, q, c, most, wide)]
                    yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), zip(*found), strict=False)) if found else {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    asked = _packed(queries.repartition(queries.count() // 2000 + 1), size, "q")
    found = _packed(vectors, size, "x").crossJoin(asked).mapInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector of the table."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
