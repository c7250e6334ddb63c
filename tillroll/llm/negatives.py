"""Hard negatives: vectors of another label that score nearly as high as a positive.

Vectors are searched through an inverted multi-index. Each half of the space
has a codebook of its own, and a cell holds the vectors with the same nearest
centre in both halves. A half's score with an anchor can't exceed that of the
centre by more than the anchor's length times the centre's radius. The cells
are therefore visited by falling sum of their halves' bounds, taken from a
heap, and the search for a window of scores ends once no cell left can hold a
better row. The results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import stored
from tillroll.sources.tables import read_table

#: Scores stay below this size, so that they and their percentages fit whole numbers of 64 bits.
LARGEST = 1 << 56
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def fit_centres(points: np.ndarray, count: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """``count`` centres (or as many as there are points) near which the points lie, by k-means."""
    centres = np.random.default_rng(seed).permutation(points)[:count].astype(np.float64)
    for _ in range(rounds):
        own = nearest_centre(points, centres)
        held = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


@dataclass
class Rows:
    """Some vectors: number of the row, id, label and whole-numbered components."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    values: np.ndarray

    def take(self, at: np.ndarray) -> Rows:
        return Rows(self.row[at], self.vec_id[at], self.label[at], self.values[at])


class Cells:
    """Rows in the cells of an inverted multi-index."""

    def __init__(self, rows: Rows, books: tuple[np.ndarray, np.ndarray]) -> None:
        self.books, self.width = books, books[0].shape[1]
        halves = rows.values[:, : self.width], rows.values[:, self.width :]
        codes = [nearest_centre(x, book) for x, book in zip(halves, books, strict=True)]
        self.radii = []
        for x, book, code in zip(halves, books, codes, strict=True):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.sqrt(((x - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.rows = rows.take(order)
        self.largest = np.abs(rows.values).max(initial=0)

    def scores(self, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        values = self.rows.values[at]
        # Floats are much faster, and exact up to 2**53.
        if len(anchor) * self.largest * np.abs(anchor).max() < 1 << 53:
            return (values @ anchor).astype(np.int64)
        return values.astype(np.int64) @ anchor.astype(np.int64)

    def visits(self, anchor: np.ndarray, least: int = 1000) -> Iterator[tuple[np.ndarray, float]]:
        """Places of rows by falling bound of their cells, at least ``least`` at a time, and the bound on all rows still to come."""
        bounds, orders = [], []
        for x, book, radius in zip((anchor[: self.width], anchor[self.width :]), self.books, self.radii, strict=True):
            bound = np.where(np.isfinite(radius), book @ x + np.sqrt(x @ x) * np.maximum(radius, 0), -np.inf)
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]])
        left, right = (b[np.isfinite(b)].tolist() for b in bounds)
        heap, seen = [(-left[0] - right[0], 0, 0)] if left else [], {(0, 0)}
        places: list[np.ndarray] = []
        while heap:
            _, i, j = heapq.heappop(heap)
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(left) and step[1] < len(right) and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-left[step[0]] - right[step[1]], *step))
            cell = orders[0][i] * len(self.books[1]) + orders[1][j]
            places.append(np.arange(self.starts[cell], self.starts[cell + 1]))
            if not heap or sum(map(len, places)) >= least:
                rest = -heap[0][0] if heap else -np.inf
                yield np.concatenate(places), rest + 1e-6 * (1 + abs(rest)) if heap else rest
                places = []

    def best(self, row: int, label: int, anchor: np.ndarray, windows: list[dict], same: bool, most: int) -> Iterator[tuple]:
        """For each window of scores the first ``most`` rows of the anchor's label, or of others: key, row, vec_id, score."""
        held = {w["key"]: [np.zeros(0, np.int64)] * 2 for w in windows}
        open_ = list(windows)
        for at, rest in self.visits(anchor):
            score = self.scores(at, anchor)
            fits = ((self.rows.label[at] == label) == same) & (self.rows.row[at] != row)
            still = []
            for w in open_:
                inside = fits & (score >= w["low"]) & (score <= w["high"])
                places, scores = (np.concatenate(x) for x in zip(held[w["key"]], (at[inside], score[inside]), strict=True))
                order = np.lexsort((self.rows.row[places], self.rows.vec_id[places], -scores))[:most]
                held[w["key"]] = [places[order], scores[order]]
                if rest >= (scores[order[-1]] if len(order) == most else w["low"]):
                    still.append(w)
            open_ = still
            if not open_:
                break
        for key, (places, scores) in held.items():
            yield from ((key, int(self.rows.row[p]), int(self.rows.vec_id[p]), int(s)) for p, s in zip(places, scores, strict=True))


def first_in_windows(vectors: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], blocks: int, same: bool, most: int) -> DataFrame:
    """The first ``most`` vectors in each of the anchors' windows: anchor, key, rank, row, vec_id, score.

    ``vectors`` has row, vec_id, label and values, ``anchors`` also windows
    (key, low, high). Higher scores come first, then smaller ids. The vectors
    lie in ``blocks``, and each task reads a block's vectors first and then
    the anchors, which pass one by one.
    """
    own = ["row", "vec_id", "label", "values"]
    placed = vectors.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), *own, F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"), *own, "windows")
    names = ["anchor", "key", "row", "vec_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Rows] = []
        block, cells = None, None
        for batch in batches:
            columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("block", "asks", "row", "vec_id", "label")}
            values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)
            rows, found = Rows(columns["row"], columns["vec_id"], columns["label"], values), []
            turns = np.flatnonzero(np.diff(columns["block"] * 2 + columns["asks"])) + 1
            for at in np.split(np.arange(batch.num_rows), turns):
                if not len(at):
                    continue
                if columns["block"][at[0]] != block:
                    block, cells, parts = columns["block"][at[0]], None, []
                if not columns["asks"][at[0]]:
                    parts.append(rows.take(at))
                    continue
                if cells is None and parts:
                    cells = Cells(Rows(*(np.concatenate([getattr(p, n) for p in parts]) for n in own)), books)
                for i in at if cells else ():
                    windows = batch.column("windows")[int(i)].as_py()
                    found += [(int(rows.row[i]), *r) for r in cells.best(rows.row[i], rows.label[i], values[i], windows, same, most)]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*found)] or [pa.array([], pa.int64())] * len(names), names=names)

    sorted_ = placed.unionByName(asking).repartition("block").sortWithinPartitions("block", "asks")
    found = sorted_.mapInArrow(search, ", ".join(f"{n} long" for n in names))
    rank = F.row_number().over(Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
    steps: int = 256, centres: int = 16, sample: int = 5000, block: int = 50_000,
) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, embedding and label; other columns are ignored,
    and ``is_anchor`` picks the anchors by these. Components count in whole
    ``steps`` of a unit, rounded down, and a score is the inner product of two such
    vectors. An anchor's positives are the first ``positives`` other rows of
    its label, its negatives for one of them the first ``negatives`` rows of
    other labels that score within ``band`` per cent of the positive, bounds
    included. Higher scores come first, ties go to smaller ids. Pairs without
    a negative have no row.

    Rows with a null id, label or vector take no part, nor do vectors with
    null or non-finite components, with so large ones that a score could pass
    2**56, or of another length than most. Rows that repeat an id count as rows of their own.
    The codebooks are learned from ``sample`` vectors; all vectors are indexed.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float(1 << 40), F.floor(x * steps)).cast("double"))
    x = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    x = x.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), "anchor", whole.alias("values"))
    x = stored(x.where(~F.exists("values", lambda v: v.isNull() | (v * v * F.size("values") >= float(LARGEST)))))
    common = x.groupBy(F.size("values").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    x = x.where(F.size("values") == common["size"])
    seen = np.array([r["values"] for r in x.orderBy(F.xxhash64("row"), "row").limit(sample).select("values").collect()])
    half = (common["size"] + 1) // 2
    books = fit_centres(seen[:, :half], centres), fit_centres(seen[:, half:], centres)
    blocks = common["count"] // block + 1

    every = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-LARGEST).alias("low"), F.lit(LARGEST).alias("high")))
    anchors = x.where("anchor")
    near = stored(first_in_windows(x, anchors.withColumn("windows", every), books, blocks, True, positives))
    low, high = F.expr(f"(score * {band[0]} + 99) div 100"), F.expr(f"score * {band[1]} div 100")
    window = F.struct(F.col("row").alias("key"), low.alias("low"), high.alias("high"))
    windows = near.where("score >= 0").groupBy(F.col("anchor").alias("row")).agg(F.collect_list(window).alias("windows"))
    hard = first_in_windows(x, anchors.join(windows, "row"), books, blocks, False, negatives)
    pairs = near.select("anchor", F.col("row").alias("key"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    result = hard.join(pairs, ["anchor", "key"]).join(named, "anchor")
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector of the table.

    Every seventh vector takes the next label first, so that some neighbours
    carry another one.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, root, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
