"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at
the same byte, the text can be cut in two without splitting a token. Such
shared cuts are found by divide and conquer: the shared end nearest to the
middle of a stretch splits it in two, and stretches without one are groups of
tokens that stand for each other as a whole. All stretches of one depth are
worked on together, for many texts at once.

Within a group, tokens whose bytes overlap are linked. How many documents of
the corpus link two ids tells how well one stands for the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tillroll.llm.blocks import expand, pack_rows, squeeze, unpack_rows
from tillroll.llm.texts import documents
from tillroll.session import stored

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose values also stand in ``b``, in order.

    Both hold ends of tokens, ascending. The stretches to search run from
    place ``first`` to place ``last`` of ``a``; their last ends are known to be shared.
    """
    found = [last]
    low, high = first, last
    # Places in b of the tokens with which each stretch begins and ends.
    b_high = np.searchsorted(b, a[last])
    b_low = np.append(-1, b_high[:-1]) + 1
    while len(low):
        # Stretches of one token on either side can't be cut.
        inner = (high > low) & (b_high > b_low)
        low, high, b_low, b_high = low[inner], high[inner], b_low[inner], b_high[inner]
        cut = (low + high - 1) // 2
        b_cut = np.searchsorted(b, a[cut])
        missed = np.flatnonzero(b[b_cut] != a[cut])
        near, far = 1, 2
        while len(missed):
            # Ends from ``near`` to before ``far`` places off the middle, the nearest first.
            middle, at_least, below = (x[missed, None] for x in ((low + high - 1) // 2, low, high))
            at = middle + np.repeat(np.arange(near, far), 2) * np.tile([1, -1], far - near)
            inside = (at >= at_least) & (at < below)
            at = np.where(inside, at, middle)
            places = np.searchsorted(b, a[at])
            shared = b[places] == a[at]
            hit, nearest = shared.any(axis=1), shared.argmax(axis=1)
            rows = np.arange(len(missed))
            cut[missed], b_cut[missed] = np.where(hit, at[rows, nearest], -1), places[rows, nearest]
            missed = missed[~hit & inside.any(axis=1)]
            near, far = far, 2 * far
        split = cut >= 0
        low, high, b_low, b_high, cut, b_cut = (x[split] for x in (low, high, b_low, b_high, cut, b_cut))
        found.append(cut)
        # Both halves of each stretch, in order.
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()
        b_low, b_high = np.stack([b_low, b_cut + 1], axis=1).ravel(), np.stack([b_cut, b_high], axis=1).ravel()
    return np.sort(np.concatenate(found))


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: visible Latin-1 ones stand for themselves, others follow from code 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [i for i in range(256) if i not in visible]
    return {chr(i): i for i in visible} | {chr(256 + n): i for n, i in enumerate(hidden)}


class Tokenizers:
    """A byte-level tokenizer (A) and one of pieces (B), with the bytes of each of their tokens.

    A's file must number its merges in their order, so that a token's id is
    also its rank. Special tokens count as ordinary text.
    """

    def __init__(self, byte_level: str, pieces: str) -> None:
        with open(byte_level, encoding="utf-8") as file:
            described = json.load(file)
        ids, merges = described["model"]["vocab"], described["model"]["merges"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"the merges of {byte_level} are not in the order of their ids")
        special, letters = {t["content"] for t in described["added_tokens"]}, _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special}
        self.a = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = SentencePieceProcessor(model_file=pieces)
        size = self.b.get_piece_size()
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self.b.id_to_piece(list(range(size))))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))

    def encode(self, text: bytes) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids; none where the tokens don't give back a space and the text."""
        plain = text.decode("utf-8", "replace")
        if not plain:
            return [], []
        a, b = self.a.encode_ordinary(" " + plain), self.b.encode(plain)
        want = b" " + text
        if b"".join([self.a_bytes[i] for i in a]) != want or b"".join([self.b_bytes[i] for i in b]) != want:
            return [], []
        return a, b


@dataclass
class Aligned:
    """The tokens of several texts, one after the other, and how they align."""

    a: np.ndarray
    b: np.ndarray
    #: Tokens of each text.
    n_a: np.ndarray
    n_b: np.ndarray
    #: Ends of the tokens in bytes over all texts.
    a_ends: np.ndarray
    b_ends: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], tokenizers: Tokenizers) -> Aligned:
        ids = [tokenizers.encode(t) for t in texts]
        a, b = (np.concatenate([np.zeros(0, np.int32), *(np.array(i[side], np.int32) for i in ids)]) for side in (0, 1))
        n_a, n_b = (np.array([len(i[side]) for i in ids], np.int64) for side in (0, 1))
        return cls(a, b, n_a, n_b, np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many tokens of A and of B each group holds, and how many groups each text has."""
        ends = np.cumsum(self.n_a)
        held = self.n_a > 0
        last = shared_cuts(self.a_ends, self.b_ends, (ends - self.n_a)[held], ends[held] - 1)
        b_last = np.searchsorted(self.b_ends, self.a_ends[last])
        per_text = np.diff(np.searchsorted(last, ends), prepend=0)
        return np.diff(last, prepend=-1), np.diff(b_last, prepend=-1), per_text

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the linked tokens of A and B, and how many links each text has.

        Two tokens overlap in one stretch of bytes, and it ends where one of them does.
        """
        ends = np.concatenate([self.a_ends, self.b_ends])
        ends.sort(kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]
        at = np.searchsorted(self.a_ends, ends)
        return at, np.searchsorted(self.b_ends, ends), np.diff(np.searchsorted(at, np.cumsum(self.n_a)), prepend=0)

    def written(self, names: np.ndarray) -> Iterator[str]:
        """Each text's groups as text: ``a1,a2|b1;a3|b2,b3``. ``names`` holds each id followed by a comma, bar and semicolon."""
        own_a, own_b, _ = self.groups
        marks_a, marks_b = np.zeros(len(self.a), int), np.zeros(len(self.b), int)
        marks_a[np.cumsum(own_a) - 1], marks_b[np.cumsum(own_b) - 1] = 1, 2
        line = np.empty(len(self.a) + len(self.b), dtype=object)
        line[np.arange(len(self.a)) + np.repeat(np.cumsum(own_b) - own_b, own_a)] = names[self.a, marks_a]
        line[np.arange(len(self.b)) + np.repeat(np.cumsum(own_a), own_b)] = names[self.b, marks_b]
        parts, start = line.tolist(), 0
        for size in (self.n_a + self.n_b).tolist():
            yield "".join(parts[start : start + size])[:-1]
            start += size


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts of successive rows with about ``size`` bytes of text together."""
    for batch in batches:
        ids, texts, start, total = batch.column("doc_id"), [], 0, 0
        for at, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py() or b"")
            total += len(texts[-1])
            if total >= size or at == batch.num_rows:
                yield ids.slice(start, at - start), texts
                texts, start, total = [], at, 0


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def align_documents(docs: DataFrame, byte_level: str, pieces: str, size: int = 1_000_000) -> DataFrame:
    """Each text's tokens under both tokenizers and the groups that stand for each other.

    ``byte_level`` and ``pieces`` are the tokenizers' files. Returns doc_id,
    the ids ``a`` and ``b``, and ``a_counts`` and ``b_counts``: how many of
    them each group takes, in order. A text that is null or empty, or that the
    tokens don't give back byte by byte behind a space, has none. Rows stay
    apart whatever their ids; other columns are ignored.
    """
    names = ["a", "b", "a_counts", "b_counts"]
    fields = pa.schema([("doc_id", pa.int64()), *((n, pa.list_(pa.int32())) for n in names)])

    def listed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(byte_level, pieces)
        for ids, texts in _slices(batches, size):
            x = Aligned.of(texts, tokenizers)
            own_a, own_b, per_text = x.groups
            columns = [ids, listed(x.a, x.n_a), listed(x.b, x.n_b), listed(own_a, per_text), listed(own_b, per_text)]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return _texts(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{n} array<int>" for n in names))


def linked_blocks(docs: DataFrame, byte_level: str, pieces: str, size: int = 2_000_000) -> DataFrame:
    """Aligns the texts in blocks of about ``size`` bytes and stores what is linked in each.

    ``rows`` has each text's doc_id, numbers of tokens, groups and links, and
    the hash of its groups as text. ``pairs`` are the block's linked ids with
    the number of texts that link them, ascending; ``held`` and ``times`` say
    which of them each text has and how often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = Tokenizers(byte_level, pieces), TaskContext.get().partitionId() << 32
        most = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
        names = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(most)], dtype=object)
        for ids, texts in _slices(batches, size):
            x = Aligned.of(texts, tokenizers)
            at_a, at_b, n_links = x.links()
            pairs, kind = np.unique(x.a[at_a].astype(np.int64) << 32 | x.b[at_b], return_inverse=True)
            own = np.repeat(np.arange(len(texts)), n_links) * max(len(pairs), 1) + kind
            own, times = np.unique(own, return_counts=True)
            text, held = np.divmod(own, max(len(pairs), 1))
            digests = [sha256(w.encode()).hexdigest() if w else "" for w in x.written(names)]
            rows = pa.table({
                "doc_id": ids, "n_a": x.n_a, "n_b": x.n_b, "n_groups": x.groups[2], "n_links": n_links,
                "groups_sha256": digests, "kinds": np.bincount(text, minlength=len(texts)),
            })
            linked = pa.StructArray.from_arrays([pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(held, minlength=len(pairs))], ["a", "b", "docs"])
            yield pa.RecordBatch.from_pydict({
                "block": [number], "rows": [pack_rows(rows)], "held": [squeeze(held.astype("<i4"))], "times": [squeeze(times.astype("<i4"))],
                "pairs": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), linked),
            })
            number += 1

    schema = "block long, rows binary, held binary, times binary, pairs array<struct<a: long, b: long, docs: long>>"
    return stored(_texts(docs).mapInArrow(run, schema))


def link_counts(blocks: DataFrame) -> DataFrame:
    """How many documents link each two ids: a, b, documents, and ``best``, whether none is linked to ``a`` in more."""
    counts = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("docs").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def alignment_statistics(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document, how its tokens align and how common its links are in the corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is
    the highest of their A id, ties included), count_sum (the links' counts
    added up) and groups_sha256. A link's count is the number of documents
    that link the same two ids. Documents without tokens, as
    :func:`align_documents` defines them, have zeros and an empty hash.

    Ids meet their counts once per block of texts, not once per text.
    """
    blocks = linked_blocks(docs, byte_level, pieces)
    asked = blocks.select("block", F.inline("pairs")).drop("docs")
    known = asked.join(link_counts(blocks), ["a", "b"]).groupBy("block")
    known = known.agg(F.sort_array(F.collect_list(F.struct("a", "b", "documents", "best"))).alias("known"))
    known = known.select("block", F.col("known.documents").alias("documents"), F.col("known.best").alias("best"))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(n)[at] for n in batch.schema.names}
                rows = unpack_rows(row["rows"].as_py())
                held, times = expand(row["held"].as_py(), "<i4"), expand(row["times"].as_py(), "<i4").astype(np.int64)
                best, count = np.zeros(len(held), np.int64), np.zeros(len(held), np.int64)
                if len(held):
                    count = times * row["documents"].values.to_numpy()[held]
                    best = times * row["best"].values.to_numpy(zero_copy_only=False)[held]
                ends = np.cumsum(rows["kinds"].to_numpy())
                for name, values in (("n_best", best), ("count_sum", count)):
                    upto = np.append(0, np.cumsum(values))[ends]
                    rows = rows.append_column(name, pa.array(np.diff(upto, prepend=0), pa.int64()))
                yield from rows.select(names).to_batches()

    joined = blocks.drop("pairs").join(known, "block", "left")
    return joined.mapInArrow(run, ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'long'}" for n in names))


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the table's documents under the byte-level and the piece tokenizer in the folder ``tokenizers``, by default TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_statistics(documents(spark, root), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
