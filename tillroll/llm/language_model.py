"""Language-model scores from an Elias-Fano trie of word pairs.

The model is a bigram model with Dirichlet smoothing:
p(word | before) = (pairs + weight * p(word)) / (count(before) + weight), where
p(word) is the add-one unigram probability. Words are counted first. Then the
pairs of all training texts go into tries, one per shard of the pairs: sorted
contexts, monotone pointers to each context's successors, and the successors
with their quantised smoothed probabilities. Contexts and pointers are
Elias-Fano coded, and all levels are memory-mapped while a shard answers.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.blocks import Arrays, answer, ask, expand, in_order, shard_count, text_blocks, unpack_rows, with_answers
from tillroll.llm.texts import documents, fold
from tillroll.session import stored

WORDS = {"key": "<u8", "count": "<u4"}
PAIRS = {**WORDS, "word": "<u2", "context": "<u8"}
END = 1  # stands for the hash of the end mark
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CONTEXT, _SUCCESSOR = np.uint64(24), np.uint64(32)  # bits of a pair's key
STEPS = 4096  # quantisation steps per factor of ten


def quantised(probabilities: np.ndarray) -> np.ndarray:
    """Probabilities as steps below 1; 16 bits reach down to 1e-15."""
    return np.round(-np.log10(probabilities) * STEPS).astype(np.uint16)


class Monotone:
    """Elias-Fano code of a non-decreasing sequence: low bytes as they are, the rest in unary."""

    def __init__(self, folder: str, name: str, values: np.ndarray) -> None:
        spread = int(values[-1]) // len(values) + 1 if len(values) else 1
        self.width = -(-spread.bit_length() // 8)
        high = (values >> np.uint64(8 * self.width)).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(high[-1] + 1 if len(high) else 0, dtype=np.uint8)
        unary[high] = 1
        low = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        self.low, self.high = mapped(folder, f"{name}-low", low), mapped(folder, f"{name}-high", np.packbits(unary))

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high))
        value = (places - np.arange(len(places))).astype(np.uint64) << np.uint64(8 * self.width)
        for i in range(self.width):
            value |= self.low[:, i].astype(np.uint64) << np.uint64(8 * i)
        return value


def mapped(folder: str, name: str, values: np.ndarray) -> np.ndarray:
    """Writes an array to a file and maps it into memory."""
    np.save(f"{folder}/{name}.npy", values)
    return np.load(f"{folder}/{name}.npy", mmap_mode="r" if len(values) else None)


class Trie:
    """Pairs by context and successor. A pair's key holds 24 bits of its context, then 32 of the pair.

    Among a billion pairs, one in 70 million unknown ones is taken for a known one.
    """

    def __init__(self, folder: str, pairs: np.ndarray, probabilities: np.ndarray) -> None:
        contexts, starts = np.unique(pairs >> _SUCCESSOR, return_index=True)
        self.contexts = Monotone(folder, "contexts", contexts)
        self.pointers = Monotone(folder, "pointers", np.append(starts, len(pairs)).astype(np.uint64))
        self.successors = mapped(folder, "successors", pairs.astype(np.uint32))
        self.levels = mapped(folder, "levels", quantised(probabilities) + np.uint16(1))

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Quantised probability of each pair plus 1, or 0 for unknown ones: search its successor among its context's alone."""
        contexts, pointers = self.contexts.values(), self.pointers.values().astype(np.int64)
        found = np.zeros(len(pairs), dtype=np.uint16)
        if not len(contexts):
            return found
        at = np.minimum(np.searchsorted(contexts, pairs >> _SUCCESSOR), len(contexts) - 1)
        wanted, low, end = pairs.astype(np.uint32), pointers[at], pointers[at + 1]
        high = end.copy()
        for _ in range(int((end - low).max()).bit_length()):
            middle = (low + high) >> 1
            less = (self.successors[np.minimum(middle, len(self.successors) - 1)] < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        place = np.minimum(low, len(self.successors) - 1)
        hit = (contexts[at] == pairs >> _SUCCESSOR) & (low < end) & (self.successors[place] == wanted)
        found[hit] = self.levels[place[hit]]
        return found


class Tokens:
    """The tokens of a block's texts, each text closed by an end mark."""

    def __init__(self, row: dict, folds: int, held_out: int) -> None:
        self.ids, ends = unpack_rows(row["rows"])["doc_id"].combine_chunks(), expand(row["ends"], "<i8").tolist()
        text = expand(row["text"], "u1").tobytes().lower()
        words = [text[a:b].split() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        self.sizes = np.array([len(w) + 1 for w in words])
        number: dict[bytes, int] = {}
        for w in words:
            number.update(dict.fromkeys(w))
        for w in number:
            number[w] = xxh64_intdigest(w) & ~1
        hashes = np.fromiter(chain.from_iterable((*map(number.__getitem__, w), END) for w in words), dtype=np.uint64, count=int(self.sizes.sum()))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.words, self.word = np.unique(hashes, return_inverse=True)
        learned = [i is None or crc32(str(i).encode()) % folds != held_out for i in self.ids.to_pylist()]
        self.learned = np.repeat(learned, self.sizes)

    def questions(self) -> Arrays:
        return {"key": self.words, "count": np.bincount(self.word, weights=self.learned, minlength=len(self.words))}


class Pairs:
    """The pairs of a block's tokens. ``counts`` and ``alone`` are its words' counts and unigram probabilities."""

    def __init__(self, tokens: Tokens, counts: np.ndarray, alone: np.ndarray) -> None:
        before = np.empty_like(tokens.word)
        before[1:] = tokens.word[:-1]
        before[tokens.first] = np.searchsorted(tokens.words, np.uint64(END))  # as often as texts end, they start
        mixed = tokens.words * _ODD
        pairs = mixed[tokens.word] ^ (tokens.words * np.uint64(0xD6E8FEB86659FD93))[before]
        pairs = (pairs ^ (pairs >> np.uint64(31))) * _ODD
        self.keys, self.pair = np.unique((mixed >> np.uint64(64) - _CONTEXT << _SUCCESSOR)[before] | (pairs >> np.uint64(64) - _SUCCESSOR), return_inverse=True)
        place = np.empty(len(self.keys), dtype=np.int64)
        place[self.pair] = np.arange(len(self.pair))
        self.alone, self.context = alone[tokens.word[place]], counts[before[place]]
        self.learned = tokens.learned

    def questions(self) -> Arrays:
        counts = np.bincount(self.pair, weights=self.learned, minlength=len(self.keys))
        return {"key": self.keys, "count": counts, "word": quantised(self.alone), "context": self.context}


def count_words(asked: Arrays) -> tuple[np.ndarray, list[int]]:
    """How often each word occurs in training; the totals are all tokens and all different ones."""
    _, number = np.unique(asked["key"], return_inverse=True)
    counts = np.bincount(number, weights=asked["count"]).astype(np.uint64)
    return counts[number], [int(counts.sum()), int(np.count_nonzero(counts))]


def pair_model(weight: float) -> Callable[[Arrays], tuple[np.ndarray, list[int]]]:
    """Builds a shard's trie of smoothed probabilities and looks all its pairs up."""

    def look_up(asked: Arrays) -> tuple[np.ndarray, list[int]]:
        keys, first, number = np.unique(asked["key"], return_index=True, return_inverse=True)
        counts = np.bincount(number, weights=asked["count"])
        known = counts > 0
        own = first[known]
        alone = 10 ** (asked["word"][own] / -STEPS)
        smoothed = (counts[known] + weight * alone) / (asked["context"][own] + weight)
        with tempfile.TemporaryDirectory() as folder:
            return Trie(folder, keys[known], smoothed).find(keys)[number], []

    return look_up


def score_texts(docs: DataFrame, folds: int, held_out: int, weight: float = 2000.0) -> DataFrame:
    """Log10 probabilities of all texts under a model of the texts outside one fold.

    A text's fold is the CRC-32 of its doc_id as text, modulo ``folds``; one
    without a doc_id is in no fold and so always learned from.
    Returns doc_id, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (unigrams alone) and score. Null and
    empty texts consist of the end alone. An empty table gives no rows.
    """
    blocks = text_blocks(docs, 4_000_000)
    shards = shard_count(blocks, 8_000_000)

    def ask_words(row: dict) -> Arrays:
        return Tokens(row, folds, held_out).questions()

    words = stored(answer(ask(blocks, ask_words, WORDS, shards), count_words, WORDS))
    totals = words.agg(F.sum(F.col("totals")[0]), F.sum(F.col("totals")[1])).first()
    total, different = (t or 0 for t in totals)
    known = with_answers(blocks, words, "words")

    def read(row: dict) -> tuple[Tokens, np.ndarray, np.ndarray, Pairs]:
        tokens = Tokens(row, folds, held_out)
        counts = in_order(row["words"], tokens.words, shards, "<u8")
        alone = (counts + 1.0) / (total + different + 1)
        return tokens, counts, alone, Pairs(tokens, counts, alone)

    def ask_pairs(row: dict) -> Arrays:
        return read(row)[-1].questions()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                tokens, counts, alone, pairs = read(row := batch.slice(at, 1).to_pylist()[0])
                level = in_order(row["pairs"], pairs.keys, shards, "<u2").astype(float)
                unseen = np.log10(weight * pairs.alone / (pairs.context + weight))
                smoothed = np.where(level > 0, (1 - level) / STEPS, unseen)
                sums = [np.add.reduceat(x, tokens.first) for x in ((counts > 0)[tokens.word].astype(np.int64), np.log10(alone)[tokens.word], smoothed[pairs.pair])]
                columns = [tokens.sizes, sums[0], np.full(len(tokens.ids), total), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays([tokens.ids, *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scores = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    pairs = answer(ask(known, ask_pairs, PAIRS, shards), pair_model(weight), PAIRS)
    return with_answers(known, pairs, "pairs").mapInArrow(score, scores)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document; a seventh of them is held out of the training."""
    scores = score_texts(documents(spark, root), folds=7, held_out=2)
    return scores.select("doc_id", F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
