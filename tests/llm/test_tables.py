"""The operators on whole tables: the columns they give, the rows they hold out, and the stages of the pipeline together."""

import re
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm import chat, decontamination, language_model, licenses, mixing, quality, repeats, simhash, toxicity, vectors


@pytest.fixture(scope="module")
def texts(prose):
    """Made-up documents. Every fifth insults, every third is of low quality, and the last ones are copies, quotes and leaks."""
    made = []
    for i in range(120):
        words = prose(60, i).split()
        made.append(" ".join(w + "###" if i % 3 == 0 else w for w in words) + (" You grumblefex fool." if i % 5 == 0 else ""))
    passage, item = prose(70, 500), prose(30, 501)
    return [*made, made[1], passage + " " + prose(50, 1), prose(50, 2) + " " + passage, prose(20, 3) + " " + item, None, "", "mit license"]


@pytest.fixture(scope="module")
def folder(spark, docs_of, texts, prose, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))

    docs_of(texts, [("a", "b", None)[i % 3] for i in range(len(texts))]).write.parquet(str(root / "documents.parquet"))
    write("labels", [(i, int(i % 3 != 0), int(i % 5 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, prose(30, 501)), (2, None)], "item_id long, text string")
    write("conversations", [(1, 0, "assistant", "a"), (1, 1, "user", "b"), (2, 0, "user", None)], "conv_id long, turn long, role string, text string")
    x = np.random.default_rng(1).normal(size=(300, 8))
    write("embeddings", [(i, v.tolist(), i % 10) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    return str(root)


@pytest.mark.parametrize(
    ("made", "parts", "fold", "columns"),
    [
        (toxicity.toxic_documents, 4, 2, ["doc_id", "held_out", "score", "predicted"]),
        (language_model.document_likelihoods, 7, 2, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]),
        (quality.quality_scores, 3, 1, ["doc_id", "held_out", "score", "predicted"]),
    ],
)
def test_learned_scores_hold_a_fold_out(spark, folder, texts, made, parts, fold, columns):
    rows = made(spark, folder)
    assert set(columns) <= set(rows.columns)
    rows = rows.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % parts == fold) for r in rows)
    if "predicted" in columns:
        cut = 0.3 if parts == 4 else 0.5
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= cut) for r in rows)


def test_digests_of_documents(spark, folder, texts):
    prints = {r.doc_id: r for r in simhash.document_fingerprints(spark, folder).collect()}
    assert len(prints) == len(texts) and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in prints.values())
    assert prints[120].component_id == 1 and prints[120].fingerprint == prints[1].fingerprint
    cut = {r.doc_id: r for r in repeats.document_repeats(spark, folder).collect()}
    assert cut[120].n_removed == cut[120].n_bytes == len(texts[1]) and cut[122].n_removed > 300 and cut[121].n_removed > 0
    assert all(len(r.kept_sha256) == 64 for r in cut.values())
    found = {r.doc_id: r for r in licenses.document_licenses(spark, folder).collect()}
    assert (found[126].n_base, found[126].base_labels, found[126].first_word) == (1, "mit", 0)
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, folder).collect()} == {(123, 1)}
    mix = mixing.mixed_documents(spark, folder).collect()
    assert len(mix) == len(texts) and all(r.taken <= 2 * r.size for r in mix)


def test_conversations_and_vectors(spark, folder):
    assert {r.conv_id for r in chat.repaired_conversations(spark, folder).collect()} == {1, 2}
    near = vectors.nearest_vectors(spark, folder).collect()
    assert sorted((r.query_id, r.rank) for r in near) == [(q, k) for q in (0, 100, 200) for k in range(1, 11)]


def test_pipeline_stages_take_effect_in_turn(spark, folder, texts):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "repeated passages", "benchmark leaks", "mix"]
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert not any(i % 5 == 0 for i in kept if i < 120) and not {1, 120} <= kept and 123 not in kept
    assert len([i for i in kept if i < 120]) > 80
    assert all(r.text in texts[r.doc_id] or r.doc_id in (121, 122) for r in rows)
