"""Toxicity by multiple-instance learning.

Only documents carry labels, yet single sentences offend. A logistic model
gives each sentence a probability, and a document is toxic if any sentence is:
P(document) = 1 - product of (1 - p(sentence)), the noisy-or. Training follows
the gradient of the documents' likelihood through that product, so the model
learns which sentences are to blame and can point at them later.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, fold, map_texts, plain_words, text_column
from tillroll.sources.tables import read_table

SLOTS = 1 << 18
_SENTENCE = re.compile(rb"[^.!?\n]+")


def word_slots(word: bytes) -> set[int]:
    """Feature slots of a word: itself and its first four and five bytes, which catch inflected forms."""
    return {crc32(b"w" + word) % SLOTS, crc32(b"4" + word[:4]) % SLOTS, crc32(b"5" + word[:5]) % SLOTS}


def sentence_slots() -> Callable[[bytes], tuple]:
    """For training: the distinct slots of all sentences in a row, and how many each sentence has."""
    known: dict[bytes, set[int]] = {}

    def of(text: bytes) -> tuple:
        slots: list[int] = []
        sizes: list[int] = []
        for sentence in _SENTENCE.findall(text):
            own: set[int] = set()
            for word in plain_words(sentence):
                if word not in known:
                    if len(known) > 200_000:
                        known.clear()
                    known[word] = word_slots(word)
                own |= known[word]
            if own:
                slots += own
                sizes.append(len(own))
        return slots, sizes

    return of


def telling_slots(docs: list[tuple], errors: float = 4.0, least: int = 3) -> np.ndarray:
    """Marks slots in at least ``least`` documents, and in more toxic ones than chance gives by ``errors`` standard errors."""
    seen, toxic = np.zeros(SLOTS), np.zeros(SLOTS)
    for slots, _, label in docs:
        own = np.unique(slots)
        seen[own] += 1
        toxic[own] += label
    share = sum(d[2] for d in docs) / max(1, len(docs))
    return (seen >= least) & (toxic - seen * share > errors * np.sqrt(seen * share * (1 - share)))


def fit_noisy_or(docs: list[tuple], steps: int = 150, rate: float = 0.1, ridge: float = 1e-5) -> np.ndarray:
    """Slot weights, and the bias as the last value, from (slots, sizes, label) per document.

    Only telling slots get a weight, so that rare words can't learn single
    documents by heart. Documents without words are left out; without both
    labels the weights stay 0 and nothing scores as toxic.
    """
    docs = [d for d in docs if len(d[1])]
    weights = np.zeros(SLOTS + 1)
    weights[-1] = -30.0
    labels = np.array([d[2] for d in docs], dtype=float)
    if not 0 < labels.sum() < len(labels):
        return weights
    kept = telling_slots(docs)
    sizes = np.concatenate([np.asarray(d[1], dtype=np.int64) for d in docs])
    slots = np.concatenate([np.asarray(d[0], dtype=np.int32) for d in docs])
    sentence = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[kept[slots]]
    used, slots = np.unique(slots[kept[slots]], return_inverse=True)
    per_doc = np.array([len(d[1]) for d in docs])
    first = np.concatenate([[0], np.cumsum(per_doc)[:-1]])
    doc = np.repeat(np.arange(len(docs)), per_doc)

    theta = np.zeros(len(used) + 1)
    theta[-1] = math.log(labels.mean() / per_doc.mean())
    speed, power = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights=theta[slots], minlength=len(sizes)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), first))
        blame = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-12), 1.0)[doc] * p
        slope = np.append(np.bincount(slots, weights=blame[sentence], minlength=len(used)), blame.sum()) / len(docs)
        slope[:-1] += ridge * theta[:-1]
        speed = 0.9 * speed + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        theta -= rate * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    weights[used], weights[-1] = theta[:-1], theta[-1]
    return weights


def sentence_scorer(weights: np.ndarray, locate_from: float) -> Callable[[], Callable[[bytes], tuple]]:
    """Scores one text: the noisy-or of its sentences, and the sentences at or above ``locate_from``."""

    class Words(dict):
        def __missing__(self, word: bytes) -> float:
            if len(self) > 500_000:
                self.clear()
            self[word] = value = float(sum(table[i] for i in word_slots(word)))
            return value

    table = weights.astype(np.float32)
    bias = float(weights[-1])

    def work() -> Callable[[bytes], tuple]:
        value = Words()

        def of(text: bytes) -> tuple:
            clean, found = 0.0, []
            for m in _SENTENCE.finditer(text):
                words = plain_words(m[0])
                if not words:
                    continue
                z = bias + sum(map(value.__getitem__, set(words)))
                p = 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))
                clean += math.log1p(-min(p, 1 - 1e-12))
                if p >= locate_from:
                    found.append({"start": m.start(), "end": m.end(), "score": p})
            return -math.expm1(clean), found

        return of

    return work


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 8000) -> np.ndarray:
    """Learns from at most ``most_labelled`` labelled documents, taken in hash order of their ids.

    ``labels`` holds doc_id and toxic (0 or 1; rows with null are left out).
    The sample's slots, not its texts, come to the driver.
    """
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    slots = map_texts(texts, sentence_slots, "slots array<int>, sizes array<int>")
    sample = slots.join(chosen, "doc_id").select("doc_id", "slots", "sizes", "toxic").toArrow().sort_by("doc_id")
    return fit_noisy_or([(s.values.to_numpy(), n.values.to_numpy(), y.as_py()) for s, n, y in zip(sample["slots"], sample["sizes"], sample["toxic"])])


def score_toxicity(docs: DataFrame, weights: np.ndarray, locate_from: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1) and offending: byte ranges of sentences at or above ``locate_from``.

    Null, empty and wordless texts score 0. Every row gives one result row.
    """
    columns = "score double, offending array<struct<start: int, end: int, score: double>>"
    return map_texts(docs, sentence_scorer(weights, locate_from), columns)


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Scores every document; a quarter of the labels is held out of the training."""
    docs, held_out = documents(spark, root), fold(F.col("doc_id"), 4) == 2
    weights = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "offending")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Documents that score under ``threshold``, with all their columns."""
    score = sentence_scorer(fit_toxicity(docs, labels), 1.0)
    return docs.where(text_column(lambda: lambda text, of=score(): of(text)[0], "double") < threshold)
