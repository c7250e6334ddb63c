"""Operators on whole texts against brute-force versions, on invented texts."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.blocks import pack_rows, squeeze
from tillroll.llm.decontamination import Pattern, find_leaks, without_leaks
from tillroll.llm.language_model import STEPS, score_texts
from tillroll.llm.licenses import rules, scan_licenses
from tillroll.llm.mixing import mixed_texts
from tillroll.llm.repeats import KINDS, Spans, ask_anchors, cut_texts, digest, without_repeats
from tillroll.llm.simhash import near_duplicates, without_near_duplicates


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_fingerprints_and_groups(docs_of, prose, odd):
    base = [prose(80, s) for s in range(4)]
    texts = odd + base + base[:2] + [b + " end" for b in base] + [b.upper() for b in base[:1]]
    prints = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        parts = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs_of(texts)).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    kept = without_near_duplicates(docs_of(texts))
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == docs_of(texts).columns


def test_crowded_fingerprints_keep_every_link(spark):
    from tillroll.llm.graphs import components
    from tillroll.llm.simhash import close_pairs

    prints = [sum(1 << b for b in range(12) if i >> b & 1) for i in range(0, 4096, 3)] + [-1, -2, 1 << 40]
    pairs = close_pairs(spark.createDataFrame([(p,) for p in prints], "f long"))
    assert all((r.f ^ r.g) % 2**64 and ((r.f ^ r.g) % 2**64).bit_count() <= 2 for r in pairs.collect())
    root = {r.node: r.root for r in components(pairs).collect()}
    for p in prints:
        near = [q for q in prints if ((p ^ q) % 2**64).bit_count() <= 2]
        assert len({root.get(q, q) for q in near}) == 1


def left_bytes(texts):
    """By comparing all strings of 100 bytes: each text's size, bytes removed, stretches removed, and hash of the rest."""
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        left = bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    return want


def test_repeated_bytes(docs_of, prose, odd):
    passage = prose(60, 1)
    texts = odd + [passage, "é" + passage[:150], passage + passage, prose(40, 2) + passage[20:], "x" * 120, passage[:99], "é" * 90]
    want = left_bytes(texts)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in cut_texts(docs_of(texts), digest).collect()}
    assert got == want
    cut = without_repeats(docs_of(texts))
    assert cut.columns == docs_of(texts).columns
    assert {r.doc_id: len(r.text) for r in cut.collect()}[8] == len(passage)


def test_repeats_do_not_depend_on_blocks(docs_of, prose):
    passage = prose(80, 1)
    texts = [passage, passage] + [prose(20, s) + passage[s * 7 : s * 7 + 130] + prose(20, s + 50) for s in range(2, 12)]
    apart = docs_of(texts).repartition(8, F.col("doc_id") > 0)
    assert apart.select(F.spark_partition_id()).distinct().count() == 2
    for docs in (apart, docs_of(texts).coalesce(1)):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in cut_texts(docs, digest).collect()}
        assert got == left_bytes(texts)


def test_passages_are_compared_by_whole_hashes(prose):
    text = np.frombuffer(prose(80).encode(), dtype=np.uint8)
    row = {"rows": pack_rows(pa.table({"doc_id": [0]})), "ends": squeeze(np.array([len(text)])), "text": squeeze(text)}
    spans = Spans(row)
    assert (ask_anchors(row)["span"].astype(KINDS["span"]) == spans.content[spans.distinct()[0]]).all()


def test_language_model(docs_of, prose, odd):
    texts = odd + [prose(50, s) for s in range(20)]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for t in texts]
    learned = [t for i, t in enumerate(tokens) if crc32(str(i).encode()) % 5 != 1]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t, strict=False))
    space = words.total() + len(words) + 1
    for r in score_texts(docs_of(texts), folds=5, held_out=1, weight=50.0).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((words[w] + 1) / space) for w in own)
        score = sum(math.log10((pairs[b, w] + 50 * (words[w] + 1) / space) / (words[b] + 50)) for b, w in zip([None, *own], own, strict=False))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), words.total())
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, abs=len(own) / STEPS)


def edits(a, b):
    """Fewest edits between a and any part of b."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return min(row)


def test_leaks(spark, docs_of, prose, odd):
    item, other = prose(30, 7), prose(30, 8)
    near = item[:40] + "q" + item[42:90] + item[93:]
    texts = odd + [prose(50, 1) + " " + item.upper() + " tail", "w " + near.replace(" ", "\n ") + " w", prose(200, 3), other[: len(other) // 2]]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, item)], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id, r.edits > 0) for r in find_leaks(docs_of(texts), items).collect()) == [(8, 1, False), (8, 5, False), (9, 1, True), (9, 5, True)]
    assert {r.doc_id for r in without_leaks(docs_of(texts), items).collect()} == set(range(len(texts))) - {8, 9}
    assert without_leaks(docs_of(texts), items.limit(0)).count() == len(texts)
    short = spark.createDataFrame([(1, "a"), (2, "Nana split!")], "item_id int, text string")
    held = find_leaks(docs_of(["banana split", "a", "one, a two", "la nana\nsplit up", "nana splits"]), short).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.last_word) for r in held if not r.edits) == [(1, 1, 0, 0), (2, 1, 0, 1), (3, 2, 0, 2)]
    assert {r.doc_id for r in held if r.item_id == 1} == {1, 2}
    for a, b in [("kitten", "the sitting cat"), ("abc", ""), ("aaaa", "baab"), (item[:70], near)]:
        assert Pattern(a, 0, len(a), 9).nearest(b)[0] == edits(a, b)


def test_licenses(docs_of, odd):
    texts = odd + [
        "Licensed under the Apache License, Version 2.0.", "The MIT  License! mit-license", "SPDX-License-Identifier: GPL-3.0-only",
        "This is permitted by the GNU General Public License", "summit license", "mit license",
    ]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(docs_of(texts)).collect()}
    assert len(rules()) > 200 and len(got) == len(texts)
    assert got[0] == got[1] == (0, 0, None, None, "", "")
    assert got[8] == (8, 1, 3, 3, "apache", "apache,apache-2.0")
    assert got[9] == (5, 2, 1, 3, "mit", "mit")
    assert got[10][4:] == ("", "gpl-3.0") and got[11][4:] == ("gpl", "gpl")
    assert got[12][1:] == got[13][1:] == (0, None, None, "", "") and got[13][0] == 1


def test_null_and_repeated_ids(spark, prose):
    a, b, c = prose(80, 1), prose(80, 2), prose(80, 3)
    rows = [(None, a, "w"), (None, b, "x"), (7, c, "y"), (7, prose(80, 4), "z"), (7, c, "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(3)
    kept = without_near_duplicates(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([*rows[:4], rows[5]])
    for table in (docs, docs.coalesce(1)):
        cut = without_repeats(table)
        assert cut.schema.simpleString() == "struct<doc_id:int,text:string,source:string>"
        assert Counter(map(tuple, cut.collect())) == Counter([*rows[:4], (7, "", "y"), (None, "", None)])
    assert Counter(r.doc_id for r in score_texts(docs, 5, 1).collect()) == {None: 3, 7: 3}
    assert sum(len(r.text.split()) for r in mixed_texts(kept).collect()) == pytest.approx(1.5 * 320, abs=16)


def test_empty_tables(spark, docs_of):
    none = docs_of(["a"]).limit(0)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for result in (near_duplicates(none), cut_texts(none, digest), score_texts(none, 5, 1), find_leaks(none, items), scan_licenses(none)):
        assert result.collect() == []
