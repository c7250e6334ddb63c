"""Token alignment against a brute-force version that compares byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.alignment import BYTE_LEVEL, PIECES, Tokenizers, align_documents, alignment_statistics, document_alignments, shared_cuts


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]


@pytest.fixture(scope="module")
def tokenizers(files):
    return Tokenizers(*files)


def spans(ids, table):
    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids, strict=False))


def aligned(text, tokenizers):
    """Groups and links of one text, by comparing the bytes that its tokens cover."""
    a, b = (spans(ids, t) for ids, t in zip(tokenizers.encode((text or "").encode()), (tokenizers.a_bytes, tokenizers.b_bytes), strict=True))
    groups, start = [], 0
    for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append(tuple([i for s, e, i in side if start <= s and e <= cut] for side in (a, b)))
        start = cut
    return groups, [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]


def expected(texts, tokenizers):
    made = [aligned(t, tokenizers) for t in texts]
    count = Counter(p for _, links in made for p in set(links))
    most = {}
    for (i, _), n in count.items():
        most[i] = max(most.get(i, 0), n)
    rows = []
    for doc_id, (groups, links) in enumerate(made):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        n_a, n_b = (sum(len(g[side]) for g in groups) for side in (0, 1))
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        rows.append((doc_id, n_a, n_b, len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), digest))
    return rows


MORE = ["naïve café 東京都 🎉🎉", "<|endoftext|> <s> </s>", "a▁b", "x y  z\t\n ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab", "\u0000 0x00", "ﬁne"]


def test_ids_are_those_of_the_file(files, tokenizers, prose, odd):
    own = Tokenizer.from_file(files[0])
    own.encode_special_tokens = True
    letters = "".join(f" a{chr(c)}b {chr(c)}1{chr(c)}. {chr(c)}" for c in range(0x3000) if c)
    for text in [*filter(None, odd), *MORE, prose(100, 5), letters, "x" * 100_000]:
        ids = own.encode(" " + text, add_special_tokens=False).ids
        assert tokenizers.a.encode_ordinary(" " + text) == ids
        assert b"".join(tokenizers.a_bytes[i] for i in ids) == b" " + text.encode()


def test_cuts_are_all_shared_ends():
    random = np.random.default_rng(1)
    for size in (1, 2, 9, 200, 3000):
        for chance in (0.02, 0.5, 0.95):
            a, b = (np.append(np.flatnonzero(random.random(size) < chance), size) for _ in range(2))
            got = shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
            assert a[got].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_alignment_statistics(docs_of, prose, odd, files, tokenizers):
    texts = odd + MORE + [prose(60, s) for s in range(6)] + [prose(60, 1)]
    got = alignment_statistics(docs_of(texts), *files).collect()
    assert sorted(map(tuple, got)) == expected(texts, tokenizers)


def test_groups_cover_all_tokens(docs_of, prose, odd, files, tokenizers):
    texts = odd + MORE + [prose(200, 3)]
    for r in align_documents(docs_of(texts), *files, size=50).collect():
        groups, a, b = [], list(r.a), list(r.b)
        for n, m in zip(r.a_counts, r.b_counts, strict=True):
            groups.append((a[:n], b[:m]))
            a, b = a[n:], b[m:]
        assert not a and not b and groups == aligned(texts[r.doc_id], tokenizers)[0]


def test_null_and_repeated_ids_stay_apart(spark, files, docs_of):
    docs = spark.createDataFrame([(None, "one two"), (None, None), (3, "one two"), (3, "one two")], "doc_id int, text string")
    got = alignment_statistics(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in got) == [(0, 0, 0), (0, 2, 6), (3, 2, 6), (3, 2, 6)]
    assert alignment_statistics(docs_of(["a"]).limit(0), *files).collect() == []


def test_documents_table(spark, docs_of, prose, tmp_path, tokenizers):
    texts = [prose(30, s) for s in range(5)] + [None]
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_alignments(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(texts, tokenizers)
