"""Text quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text. Each partition sums its part of the normal equations; their sum
fits the ridge scores, and isotonic regression turns scores into
probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, fold, map_texts
from tillroll.session import stored
from tillroll.sources.tables import read_table

_KINDS = np.zeros((5, 256), dtype=bool)
_KINDS[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = True  # letters
_KINDS[1, 65:91] = True  # capitals
_KINDS[2, 48:58] = True  # digits
_KINDS[3, [9, 10, 11, 12, 13, 32]] = True  # blanks
_KINDS[4, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:!?'\"-()"]] = True  # symbols
STATISTICS = 14


def text_statistics() -> Callable[[bytes], tuple]:
    """Statistics of one text, each within about 0 to 5; all 0 for a text without words."""

    def of(text: bytes) -> tuple:
        words = text.split()
        if not words:
            return ([0.0] * STATISTICS,)
        codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        n, lines = len(words), [x for x in text.split(b"\n") if x]
        counts = Counter(words)
        again = sum(map(bytes.__eq__, words, words[1:]))
        odd = sum(1 for w in counts if re.search(rb"[^\w\x80-\xff][^\w\s\x80-\xff]|[A-Za-z][0-9]|[0-9][A-Za-z]", w))
        ends = sum(x[-1:] in b".!?" for x in lines)
        kinds = (_KINDS @ codes) / len(text)
        return ([
            math.log1p(n) / 3, *kinds.tolist(), (len(text) - int(codes[32])) / n / 5, len(counts) / n, again / n,
            counts.most_common(1)[0][1] / n, odd / len(counts), ends / len(lines), len(set(lines)) / len(lines),
            min(n / len(lines), 200) / 50,
        ],)

    return of


@dataclass
class QualityModel:
    """A fitted model; all parts are small arrays of fixed size."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(z @ self.waves + self.phases) * math.sqrt(2 / self.waves.shape[1])
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum of [x, y] by [x, y] over the rows: one matrix row per partition and feature, summed by Spark."""
    width = model.waves.shape[1] + 2

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            if b.num_rows:
                x = np.hstack([model.features(_matrix(b.column("stats"))), b.column("y").to_numpy()[:, None]])
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "v": list(total)})

    rows = labelled.mapInArrow(part, "i int, v array<double>")
    summed = rows.groupBy("i").agg(*(F.sum(F.col("v")[j]).alias(f"c{j}") for j in range(width)))
    return np.array([r[1:] for r in sorted(summed.collect())])


def isotonic(scores: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Non-decreasing levels closest to good / count, for bins in order of score (pool adjacent violators)."""
    pools: list[list[float]] = []
    for g, n in zip(good, count, strict=True):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([[g / n] * int(k) for g, n, k in pools]) if pools else np.zeros(len(scores))


def fit_quality(labelled: DataFrame, features: int = 96, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fits on all rows of ``labelled``: stats (array of double) and y (0.0 or 1.0).

    ``width`` is the kernel's in standard deviations. Without rows every
    score is 0.5.
    """
    columns = [F.col("stats")[i] for i in range(STATISTICS)]
    sums = labelled.agg(*map(F.avg, columns), *map(F.stddev_pop, columns), F.count("*")).first()
    random = np.random.default_rng(seed)
    waves, phases = random.normal(size=(STATISTICS, features)) / width, random.uniform(0, 2 * math.pi, features)
    if not sums[-1]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), waves, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    spread = np.maximum(np.array(sums[STATISTICS:-1], dtype=float), 1e-3)
    model = QualityModel(np.array(sums[:STATISTICS], dtype=float), spread, waves, phases, np.zeros(features + 1), np.zeros(1), np.zeros(1))
    m = _normal_equations(labelled, model)
    model.weights = np.linalg.solve(m[:-1, :-1] + ridge * sums[-1] * np.eye(features + 1) / features, m[:-1, -1])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                at = np.clip(np.round(model.raw(_matrix(b.column("stats"))) * 200), -200, 400).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"bin": at, "y": b.column("y")})

    found = sorted(labelled.mapInArrow(bins, "bin int, y double").groupBy("bin").agg(F.sum("y"), F.count("*")).collect())
    at, good, count = (np.array(x, dtype=float) for x in zip(*found, strict=True))
    model.steps, model.levels = at / 200, isotonic(at, good, count)
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) for rows of doc_id and stats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "score": model.score(_matrix(b.column("stats")))})

    return statistics.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every row of ``docs``, learning from the rows of ``labels`` (doc_id, quality 0 or 1).

    Null and empty texts are scored like any text without words. Labels that
    are null, or of unknown documents, are left out.
    """
    statistics = stored(map_texts(docs, text_statistics, "stats array<double>"))
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("y"))
    labelled = statistics.join(known, "doc_id").select("stats", "y")
    return score_quality(statistics, fit_quality(labelled))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Scores every document; a third of the labels is held out of the training."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = quality_of(documents(spark, root), read_table(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
