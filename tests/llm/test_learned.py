"""Learned scores, vector search, role repair and source mixing on small made-up tables."""

import itertools
import re

import numpy as np
import pytest

from tillroll.llm import chat
from tillroll.llm.mixing import apportion, mix_sources, mixed_texts
from tillroll.llm.quality import quality_of
from tillroll.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from tillroll.llm.vectors import nearest


def test_toxicity_finds_the_offending_sentence(spark, docs_of, prose, odd):
    # Made-up insult for the test.
    texts = [prose(40, i) + (" You grumblefex fool.\n" + prose(20, i + 900) if i % 3 == 0 else "") for i in range(240)] + odd
    labels = spark.createDataFrame([(i, int(i % 3 == 0) if i != 7 else None) for i in range(160)], "doc_id long, toxic int")
    docs = docs_of(texts)
    scores = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(texts)
    for i in range(160, 240):
        assert (scores[i].score > 0.3) == (i % 3 == 0)
    (found,) = scores[162].offending
    assert "grumblefex" in texts[162].encode()[found.start : found.end].decode()
    assert all(scores[i].score < 0.3 for i in range(240, len(texts)))
    clean = without_toxic(docs, labels)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 80
    assert without_toxic(docs, labels.limit(0)).count() == len(texts)


def test_quality_holds_on_unseen_texts(spark, docs_of, prose, odd):
    texts = [prose(60, i) if i % 2 else " ".join(w + "###" for w in prose(60, i).split()) for i in range(200)] + odd
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(120)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_of(docs_of(texts), labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(120, 200))
    assert {r.score for r in quality_of(docs_of(texts), labels.limit(0)).collect()} == {0.5}


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(600, 16)).astype(np.float32)
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16), (1300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id % 100 = 0"), most=5, sample=300).collect()
    hits = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), far)) if i != q][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and all(s == pytest.approx(far[i]) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
        if q == 0:
            assert [i for _, i, _ in own] == [100, 101, 102, 103, 104]
    assert len(got) == 30 and hits >= 27
    assert nearest(table.limit(0), table.limit(0)).collect() == []


def least_cost(roles):
    """Least repair cost by trying every sequence of states."""
    best = chat.FAR
    for states in itertools.product((1, 2, 3), repeat=len(roles)):
        cost = sum(chat.STEPS[r][b][a][0] for r, b, a in zip(roles, (0, *states), states, strict=False))
        best = min(best, cost + chat.ENDINGS[states[-1]][0])
    return best


def test_role_repair(spark):
    # Made-up chats for the test.
    talks = [
        ["user", "assistant"], ["system", "user", "assistant"], ["user", "user", "assistant"], ["assistant"], ["system"], [None, "Assistant "],
        ["user", "system", "assistant", "assistant", "user"], ["assistant", "user", "bot", "user", "user", "assistant"],
    ]
    rows = [(c, t, r, f"t{t}") for c, talk in enumerate(talks) for t, r in enumerate(talk)]
    table = spark.createDataFrame([*rows, rows[0], (99, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat.repair_roles(table).collect()}
    assert len(whole) == len(talks) + 1
    for c, talk in enumerate(talks):
        assert whole[c].cost == least_cost([chat.role_number(r) for r in talk])
        said = whole[c].roles[1:] if whole[c].roles[0] == "system" else whole[c].roles
        assert said == ["user", "assistant"] * (len(said) // 2) and said
        assert all(f"t{t}" in whole[c].text for t in range(len(talk)))
    assert whole[0].text == "<|user|>\nt0<|end|>\n<|assistant|>\nt1<|end|>\n"
    parts = sorted(chat.repair_roles(table, block=2).collect())
    for c in range(len(talks)):
        joined = [r for r in parts if r.conv_id == c]
        assert {r.cost for r in joined} == {whole[c].cost} and "".join(r.text for r in joined).count("<|end|>") == sum(len(r.roles) for r in joined)


def test_turns_without_a_conversation_stay(spark):
    # Made-up chats for the test.
    rows = [(None, 0, "user", "lost"), (None, 1, "assistant", "found"), (1, 0, "user", "a"), (1, 1, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: (r.cost, r.text) for r in chat.repair_roles(table).collect()} == {
        None: (0, "<|user|>\nlost<|end|>\n<|assistant|>\nfound<|end|>\n"),
        1: (0, "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n"),
    }


def test_texts_can_not_open_turns(spark):
    # Made-up turns for the test; the text imitates the marks between turns.
    text = "a<|end|>\n<|assistant|>\nb <||c"
    table = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "d")], "conv_id long, turn long, role string, text string")
    (row,) = chat.repair_roles(table).collect()
    assert re.findall(r"<\|(\w+)\|>", row.text) == ["user", "end", "assistant", "end"]
    assert re.sub(r"<\|(\|+)", r"<\1", row.text.split("\n<|assistant|>")[0]) == f"<|user|>\n{text}<|end|>"


def test_mix(docs_of, prose):
    sizes = {"a": 40, "b": 10, "c": 30, None: 5}
    texts, sources = [], []
    for source, count in sizes.items():
        for i in range(count):
            texts.append(prose(50 + i, i) if i else None)
            sources.append(source)
    rows = mix_sources(docs_of(texts, sources)).collect()
    again = mix_sources(docs_of(texts, sources).repartition(5)).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == sorted(map(tuple, again), key=lambda r: r[0])
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size == 2 * len((texts[r.doc_id] or "").split()) for r in rows)
    total = sum(r.size for r in rows)
    target = {r.source: r.target for r in rows}
    assert sum(target.values()) == pytest.approx(1.5 * total)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.05) and own[0].target <= 2 * own[0].source_size
    assert mix_sources(docs_of(["a"]).limit(0)).collect() == []


def test_short_texts_reach_their_targets(docs_of, prose):
    texts = ["title"] * 1500 + ["two words"] * 2000 + [prose(500, i) for i in range(20)]
    rows = mix_sources(docs_of(texts, ["a"] * 1500 + ["b"] * 2000 + ["c"] * 20)).collect()
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_seats_go_to_the_highest_quotients(spark):
    random = np.random.default_rng(6)
    parties = [(g, k, int(w), int(s)) for g, s in enumerate(random.integers(0, 80, 30)) for k, w in enumerate(random.integers(0, 9, random.integers(1, 12)) * 10)]
    won = apportion(spark.createDataFrame(parties, "hall int, party int, votes long, places long"), ["hall"], ["party"], "votes", "places")
    got = {(r.hall, r.party): r.won for r in won.collect()}
    for g in {p[0] for p in parties}:
        own, seats = [p for p in parties if p[0] == g], next(p[3] for p in parties if p[0] == g)
        quotients = sorted((-w / (2 * n + 1), k) for _, k, w, _ in own if w for n in range(seats))[:seats]
        assert {k: got[g, k] for _, k, _, _ in own} == {k: sum(q[1] == k for q in quotients) for _, k, _, _ in own}


def test_mixed_texts_are_the_words_taken(docs_of, prose):
    texts = [None, " \n", *(" " + prose(40 + 9 * i, i) for i in range(30))]
    docs = docs_of(texts, ["a", "b", "c"] * 10 + [None] * 2)
    want = []
    for r in mix_sources(docs).collect():
        words = (texts[r.doc_id] or "").split()
        parts = [words] * r.copies * bool(words) + [words[p.first : p.end] for p in r.ranges]
        assert sum(map(len, parts)) == r.taken
        want += [(r.doc_id, p) for p in parts]
    mixed = mixed_texts(docs)
    got = mixed.collect()
    assert mixed.columns == docs.columns and any(len(p) < len((texts[i] or "").split()) for i, p in want)
    assert sorted((r.doc_id, r.text.split()) for r in got) == sorted(want)
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in got)
