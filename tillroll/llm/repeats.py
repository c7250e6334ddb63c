"""Repeated passages: every byte covered by a 100-byte string that starts earlier too.

Strings are compared through the corpus in two steps. Each 100-byte window
picks an anchor, its 32-byte string of least hash, so that equal windows pick
equal anchors, and neighbouring windows mostly share one. The windows that
share an anchor form a span. Spans whose anchor occurs nowhere else are done;
those equal to an earlier span are repeats as a whole; only for the rest are
windows compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.llm.blocks import LAST, Arrays, answer, ask, expand, in_order, shard_count, text_blocks, unpack_rows, with_answers
from tillroll.llm.texts import documents

WINDOW, ANCHOR = 100, 32
KINDS = {"key": "<u8", "span": "<u8", "varied": "u1", "doc": "<i8"}
ALONE, REPEATED, UNSURE = 0, 1, 2
_random = np.random.default_rng(42)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = _random.integers(1, 1 << 63, 10, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[8]
    return x ^ (x >> np.uint64(29))


def _hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchors and of all windows in a text of at least one window."""
    h, anchors = _BYTES[text], None
    for step, size in enumerate((1, 2, 4, 8, 16, 32)):
        if size == ANCHOR:
            anchors = h
        h = h[:-size] * _ODD[step] + h[size:]
    return _mix(anchors), _mix(h[: len(h) - (WINDOW - 64)] * _ODD[7] + h[WINDOW - 64 :])


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Least key of each run of ``width``."""
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[: len(keys) - (width - size)], keys[width - size :]) if width > size else keys


class Spans:
    """The spans of a block: first and last window start, anchor hash and content hash, in order of place."""

    def __init__(self, row: dict, chunk: int = 1 << 20) -> None:
        self.rows, self.ends = unpack_rows(row["rows"]), expand(row["ends"], "<i8")
        self.ids = self.rows["doc_id"].fill_null(LAST).to_numpy()
        self.text, self.chunk = expand(row["text"], "u1"), chunk
        self.starts = np.concatenate([[0], self.ends[:-1]])
        parts = [self._part(at) for at in range(0, max(0, len(self.text) - WINDOW + 1), chunk)]
        joined = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2
        self.first, self.last, self.anchor, self.content = joined

    def _part(self, at: int) -> tuple[np.ndarray, ...]:
        anchors, windows = _hashes(self.text[at : at + self.chunk + WINDOW - 1])
        low = np.uint64((1 << 31) - 1)
        keys = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64)
        chosen = (_least(keys, WINDOW - ANCHOR + 1) & low).astype(np.int64)
        starts = np.arange(at, at + len(chosen))
        doc = np.searchsorted(self.ends, starts, side="right")
        inside = np.flatnonzero(starts + WINDOW <= self.ends[np.minimum(doc, len(self.ends) - 1)])
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        turn = np.flatnonzero((np.diff(chosen[inside]) != 0) | (np.diff(inside) != 1)) + 1
        first, last = inside[np.concatenate([[0], turn])], inside[np.concatenate([turn - 1, [len(inside) - 1]])]
        shape = ((last - first) * WINDOW + chosen[first] - first).astype(np.uint64)
        # a span is at most two windows long, so its first and last window cover it
        content = _mix(windows[first] * _ODD[6] + windows[last] * _ODD[5] + shape)
        return first + at, last + at, anchors[chosen[first]], content

    def documents(self, at: np.ndarray) -> np.ndarray:
        """Ids of the documents at these places."""
        return self.ids[np.searchsorted(self.ends, at, side="right")]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct anchor, in order of place, its first span; for each span, its anchor's number."""
        _, first, number = np.unique(self.anchor, return_index=True, return_inverse=True)
        order = np.argsort(first)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return first[order], rank[number]

    def compared(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``distinct``, and which spans equal their anchor's first, and which anchors have others."""
        lead, number = self.distinct()
        same = self.content == self.content[lead][number]
        return lead, number, same, np.bincount(number, weights=~same, minlength=len(lead)) > 0

    def settled(self, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the answers about anchors: which spans are repeats, and which need their windows compared."""
        lead, number, same, varied = self.compared()
        own = np.zeros(len(same), dtype=bool)
        own[lead] = True
        code = given[number]
        repeated = same & (~own | (code == REPEATED))
        return repeated, ~repeated & (varied[number] | (code == UNSURE))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows in the chosen spans."""
        first, count = self.first[chosen], (self.last - self.first)[chosen] + 1
        before = np.cumsum(count) - count
        starts = np.repeat(first - before, count) + np.arange(count.sum())
        hashes = np.empty(len(starts), dtype=np.uint64)
        for at in range(0, len(self.text), self.chunk):
            low, high = np.searchsorted(starts, [at, at + self.chunk])
            if high > low:
                hashes[low:high] = _hashes(self.text[at : at + self.chunk + WINDOW - 1])[1][starts[low:high] - at]
        return starts, hashes


def ask_anchors(row: dict) -> Arrays:
    """Asks about each anchor's first span, and says whether later ones differ from it."""
    spans = Spans(row)
    lead, _, _, varied = spans.compared()
    return {"key": spans.anchor[lead], "span": spans.content[lead], "varied": varied, "doc": spans.documents(spans.first[lead])}


def _first_windows(spans: Spans, given: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows to compare: all starts, their numbers among the distinct ones, and those by first start and hash."""
    starts, hashes = spans.windows(spans.settled(given)[1])
    keys, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return starts, rank[number], first[order], keys[order]


def settle(asked: Arrays) -> tuple[np.ndarray, list[int]]:
    """Per key: the earliest place of each content stays, the rest is repeated.

    Several contents make it unsure, in different blocks or within one. Among
    documents of one id, those of the earlier block come first.
    """
    order = np.lexsort((asked["doc"], asked["span"], asked["key"]))
    key, span = asked["key"][order], asked["span"][order]
    fresh = np.concatenate([[True], key[1:] != key[:-1]])
    begins = fresh | np.concatenate([[True], span[1:] != span[:-1]])
    group = np.cumsum(fresh) - 1
    varied = ((np.bincount(group, weights=begins) > 1) | (np.bincount(group, weights=asked["varied"][order]) > 0))[group]
    given = np.empty(len(order), dtype="u1")
    given[order] = np.where(~begins, REPEATED, np.where(varied, UNSURE, ALONE))
    return given, []


def digest(left: bytes) -> bytes:
    return hashlib.sha256(left).hexdigest().encode()


def whole_characters(left: bytes) -> bytes:
    """The text without bytes that are no longer part of a character."""
    return left.decode("utf-8", "ignore").encode()


def cut_texts(docs: DataFrame, finish: Callable[[bytes], bytes], beside: tuple[Column, ...] = ()) -> DataFrame:
    """doc_id, the columns ``beside``, n_bytes, n_removed, n_spans and kept: what ``finish`` makes of the bytes left.

    Every row gives one result row. Documents come in order of doc_id, null last.
    """
    blocks = text_blocks(docs, beside=beside)
    schema = StructType().add("doc_id", LongType())
    for field in docs.select(*beside).schema:
        schema = schema.add(field)
    schema = schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    shards = shard_count(blocks)
    known = with_answers(blocks, answer(ask(blocks, ask_anchors, KINDS, shards), settle, KINDS), "answers")

    def ask_windows(row: dict) -> Arrays:
        spans = Spans(row)
        lead, _ = spans.distinct()
        given = in_order(row["answers"], spans.anchor[lead], shards, "u1")
        starts, _, first, keys = _first_windows(spans, given)
        return {"key": keys, "span": np.zeros(len(keys)), "varied": np.zeros(len(keys)), "doc": spans.documents(starts[first])}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                spans = Spans(row)
                lead, _ = spans.distinct()
                given = in_order(row["answers"], spans.anchor[lead], shards, "u1")
                starts, number, _, keys = _first_windows(spans, given)
                own = np.unique(number, return_index=True)[1]
                again = np.ones(len(starts), dtype=bool)
                again[own] = in_order(row["more"], keys, shards, "u1") == REPEATED
                repeated, _ = spans.settled(given)
                edge = np.zeros(len(spans.text) + 1, dtype=np.int32)
                np.add.at(edge, spans.first[repeated], 1)
                np.add.at(edge, spans.last[repeated] + WINDOW, -1)
                np.add.at(edge, starts[again], 1)
                np.add.at(edge, starts[again] + WINDOW, -1)
                gone = np.cumsum(edge[:-1]) > 0
                made = {"n_bytes": spans.ends - spans.starts, "n_removed": [], "n_spans": [], "kept": []}
                for low, high in zip(spans.starts.tolist(), spans.ends.tolist(), strict=True):
                    off, text = gone[low:high], spans.text[low:high]
                    removed = int(np.count_nonzero(off))
                    made["n_removed"].append(removed)
                    made["n_spans"].append(int(off[0]) + int(np.count_nonzero(off[1:] > off[:-1])) if removed else 0)
                    left = (text[~off] if removed else text).tobytes()
                    made["kept"].append(finish(left))
                columns = dict(zip(spans.rows.column_names, spans.rows.combine_chunks().to_batches()[0].columns, strict=True))
                yield pa.RecordBatch.from_pydict(columns | made | {"kept": pa.array(made["kept"], pa.binary())})

    windows = answer(ask(known, ask_windows, KINDS, shards), settle, KINDS)
    return with_answers(known, windows, "more").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without their repeated passages, with all their columns.

    A character of which only some bytes are repeated goes too. ``n_chars``,
    if there is one, is counted anew. doc_id can be null or repeated.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    found = cut_texts(docs, whole_characters, (others,)).select("row.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats, and the SHA-256 of what is left."""
    cut = cut_texts(documents(spark, root), digest)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias("kept_sha256"))
