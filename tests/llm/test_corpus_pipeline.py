"""The corpus pipeline on a sample table, on odd rows and on no rows."""

from __future__ import annotations

import corpus_pipeline
from corpus_samples import documents, no_documents, odd_documents


def test_stages_hand_on_documents(spark, sample_dirs, tmp_path):
    docs = spark.read.parquet(f"{sample_dirs['sf0.001']}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sample_dirs["sf0.001"]).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] == counts[3] > 0
    packed = corpus_pipeline.run(spark, sample_dirs["sf0.001"])
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {
        r["doc_id"] for r in docs.select("doc_id").distinct().collect()}


def test_stages_take_odd_rows_and_none(spark, sample_dirs):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, odd_documents(spark), sample_dirs["sf0.001"]).collect()
        assert stage(spark, no_documents(spark), sample_dirs["sf0.001"]).count() == 0, name


def test_language_stage_tells_languages_and_rejects_only_texts_in_none(spark, sample_dirs):
    english, german = "the cat and the dog sat on the mat " * 9, "der Hund und die Katze sitzen auf der Matte " * 9
    texts = [english, german, english + "then", german + "dann", "123 456", "", None]
    labels = ["en", "de", None, None, "en", None, None]
    kept = corpus_pipeline.identify_languages(spark, documents(spark, texts, langs=labels), sample_dirs["sf0.001"])
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}
    unlabelled = corpus_pipeline.identify_languages(spark, documents(spark, texts), sample_dirs["sf0.001"])
    assert {r["doc_id"]: r["lang"] for r in unlabelled.collect()} == dict.fromkeys([1, 2, 3, 4])


def test_duplicate_and_repeat_stages_keep_the_right_documents(spark, sample_dirs):
    words = [f"word{i}" for i in range(400)]
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(words[::-1]) + passage, passage + " ".join(words[100:50:-1])]
    docs = documents(spark, texts)
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, sample_dirs["sf0.001"])
    assert sorted(r["doc_id"] for r in unique.collect()) == [1, 3, 4]
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_repeated_strings(spark, unique, sample_dirs["sf0.001"]).collect()}
    assert cut[1] == texts[0] and all("shared30" not in cut[i] for i in (3, 4)) and "word399" in cut[3]
