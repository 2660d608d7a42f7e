"""Quality scores on held-out labels and odd inputs; word contexts against a plain count."""

from __future__ import annotations

import numpy as np
from corpus_samples import documents, no_documents, odd_documents, table
from pyspark.sql import functions as F

from revplan.llm import queries
from revplan.llm.quality import ROWS, WIDTH, WordRows, context_signs, fit_quality, fit_word_vectors, pooled, quality_of


def test_held_out_labels_are_told_right(spark, sample_dirs):
    root = sample_dirs["sf0.01"]
    truth = dict(zip(*(table(root, "labels")[c] for c in ("doc_id", "quality")), strict=True))
    found = queries.document_quality(spark, root).collect()
    assert len(found) == len(table(root, "documents"))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    tested = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 50 and {truth[r["doc_id"]] for r in tested} == {0, 1}
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in tested) / len(tested) > 0.95
    # Calibrated: the mean score is near the share of good documents.
    assert abs(np.mean([r["score"] for r in tested]) - np.mean([truth[r["doc_id"]] for r in tested])) < 0.05


def test_word_vectors_equal_a_plain_sum_over_neighbours(spark):
    texts = ["one two, three!! two one", "two", "", "one one one"]
    rows, (places, signs) = WordRows(), context_signs()
    want = np.zeros((ROWS, WIDTH))
    for text in texts:
        words = rows.of(text)
        for i, word in enumerate(words):
            for j in range(max(0, i - 2), min(len(words), i + 3)):
                if i != j:
                    for place, sign in zip(places[:, words[j]], signs[:, words[j]], strict=True):
                        want[word, place] += sign
    length = np.linalg.norm(want, axis=1, keepdims=True)
    assert np.allclose(fit_word_vectors(documents(spark, [*texts, None])), want / np.where(length > 0, length, 1), atol=1e-6)


def test_long_texts_are_pooled_whole():
    words = np.random.default_rng(1).integers(0, ROWS, 200_001)
    vectors = np.random.default_rng(2).normal(size=(ROWS, WIDTH))
    got = pooled(words, vectors)
    assert np.allclose(got[:WIDTH], vectors[words].mean(axis=0))
    assert np.allclose(got[WIDTH:2 * WIDTH], (vectors[words[:-1]] * vectors[words[1:]]).mean(axis=0))


def test_odd_texts_and_missing_labels(spark):
    docs = odd_documents(spark)
    labelled = docs.withColumn("label", F.when(F.col("doc_id") % 3 == 0, 1).when(F.col("doc_id") % 3 == 1, 0))
    found = docs.select("text", quality_of(docs, fit_quality(docs, labelled)).alias("score")).collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["text"] in (None, "")}) == 1
    one_label = fit_quality(docs, docs.withColumn("label", F.lit(1)))
    assert docs.select(quality_of(docs, one_label).alias("s")).where("s < 0.9").count() == 0
    none = no_documents(spark)
    unlabelled = fit_quality(none, none.withColumn("label", F.lit(1)))
    assert {r[0] for r in docs.select(quality_of(docs, unlabelled)).collect()} == {0.5}
