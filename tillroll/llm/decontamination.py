"""Benchmark decontamination by pigeonhole edit matching.

A test item that occurs with at most k edits, cut into k + 1 pieces, leaves at
least one piece untouched. One automaton finds all exact piece hits in a text.
The hits are verified with Myers's bit-parallel edit distance, from the piece
outwards: an ancestor of j pieces may hold at most j - 1 edits, so most chance
hits end at a short comparison.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, map_texts, plain_words, text_column
from tillroll.sources.tables import read_table


def normalised(text: bytes) -> str:
    """The text's plain words with a space around each; one character stands for one byte.

    The spaces at both ends make an item end where words do.
    """
    words = plain_words(text)
    return b" ".join([b"", *words, b""]).decode("latin-1") if words else ""


class Pattern:
    """A stretch of an item with the number of edits it may hold."""

    def __init__(self, text: str, start: int, end: int, edits: int) -> None:
        self.text, self.start, self.end, self.edits = text, start, end, edits

    @cached_property
    def places(self) -> dict[str, int]:
        """For each character, the bits of its places in the stretch."""
        places: dict[str, int] = defaultdict(int)
        for i, c in enumerate(self.text[self.start : self.end]):
            places[c] |= 1 << i
        return dict(places)

    def nearest(self, text: str) -> tuple[int, int]:
        """Fewest edits between the stretch and any part of ``text``, and where the first such part ends."""
        size = self.end - self.start
        every, last = (1 << size) - 1, 1 << (size - 1)
        up, down, edits = every, 0, size
        best, at = size, 0
        for i, c in enumerate(text, 1):
            same = self.places.get(c, 0)
            level = (((same & up) + up) ^ up) | same
            same |= down
            rise, fall = down | (every & ~(level | up)), up & level
            if rise & last:
                edits += 1
            elif fall & last:
                edits -= 1
                if edits < best:
                    best, at = edits, i
            rise, fall = rise << 1 & every, fall << 1 & every
            up, down = fall | (every & ~(same | rise)), rise & same
        return best, at


class Panel:
    """Test items prepared for the search."""

    def __init__(self, items: list[tuple[int | None, str]], errors: float) -> None:
        pieces: dict[str, list[tuple[int, int, list[Pattern]]]] = defaultdict(list)
        self.ids = [i for i, _ in items]
        for number, (_, text) in enumerate(items):
            count = int(len(text.strip()) * errors) + 1
            cuts = [len(text) * j // count for j in range(count + 1)]

            def climb(low: int, high: int, above: list[Pattern]) -> None:
                if high - low == 1:
                    pieces[text[cuts[low] : cuts[high]]].append((number, cuts[low], above))
                    return
                own = [Pattern(text, cuts[low], cuts[high], high - low - 1), *above]
                middle = (low + high) // 2
                climb(low, middle, own)
                climb(middle, high, own)

            if text:
                climb(0, count, [])
        self.pieces = dict(pieces)
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Items within their edits in ``text``: their number, fewest edits, and where that match ends."""
        found: dict[int, tuple[int, int]] = {}
        if not self.pieces:
            return found
        for last, piece in self.automaton.iter(text):
            for number, offset, above in self.pieces[piece]:
                if number in found and not found[number][0]:
                    continue
                zero = last + 1 - len(piece) - offset
                edits, end = 0, last + 1
                for p in above:
                    start = max(0, zero + p.start - p.edits)
                    edits, end = p.nearest(text[start : max(0, zero + p.end + p.edits)])
                    if edits > p.edits:
                        break
                    end += start
                else:
                    found[number] = min(found.get(number, (edits, end)), (edits, end))
        return found


def item_batches(items: DataFrame, most_bytes: int = 8_000_000) -> list[list[tuple]]:
    """The items, normalised, in batches of about ``most_bytes`` of text: each task holds one batch at a time."""
    known = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // most_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [[(r[0], normalised(bytes(r[1]))) for r in known.where(part == i).collect()] for i in range(count)]


def _searcher(items: list[tuple], errors: float) -> Callable[[], Callable[[bytes], tuple]]:
    def work() -> Callable[[bytes], tuple]:
        panel = Panel(items, errors)

        def of(text: bytes) -> tuple:
            words = normalised(text)
            hits = panel.find(words)
            return ([{"item_id": panel.ids[n], "edits": e, "last_word": words.count(" ", 1, end - 1)} for n, (e, end) in sorted(hits.items())],)

        return of

    return work


def find_leaks(docs: DataFrame, items: DataFrame, errors: float = 0.1) -> DataFrame:
    """Test items that documents hold: doc_id, item_id, edits, last_word.

    An item counts as held if its words occur in a row with at most ``errors``
    edits per character, whatever the case, punctuation and line breaks. An
    end of it inside a longer word is an edit too.
    ``edits`` is the fewest at any place, ``last_word`` the number of the word
    where that place ends. Null texts match nothing, nor do items without
    words. Repeated items are matched each by itself.
    """
    found = None
    for batch in item_batches(items):
        hits = map_texts(docs, _searcher(batch, errors), "hits array<struct<item_id: long, edits: int, last_word: int>>")
        part = hits.select("doc_id", F.inline("hits"))
        found = part if found is None else found.unionAll(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, errors: float = 0.1) -> DataFrame:
    """Documents that hold no test item, with all their columns."""
    for batch in item_batches(items):
        search = _searcher(batch, errors)
        docs = docs.where(text_column(lambda search=search: lambda text, of=search(): not of(text)[0], "boolean"))
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
