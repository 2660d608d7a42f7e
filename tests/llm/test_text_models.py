"""Language identification on held-out texts; token counts against every way to cut a word."""

from __future__ import annotations

import math
import random
from functools import cache
from itertools import pairwise

import pytest
from corpus_samples import documents, no_documents, odd_documents, table, text_or_none

from revplan.llm import queries
from revplan.llm.language_id import fit_languages, language_of
from revplan.llm.token_counts import BYTE_SCORE, WORD_START, UnigramVocabulary, count_tokens, fit_unigram, sentencepiece_pieces


def test_held_out_languages_are_told_right(spark, sample_dirs):
    docs = table(sample_dirs["sf0.01"], "documents")
    truth = {k: text_or_none(v) for k, v in zip(docs["doc_id"], docs["lang"], strict=True)}
    texts = {k: text_or_none(v) for k, v in zip(docs["doc_id"], docs["text"], strict=True)}
    found = queries.document_languages(spark, sample_dirs["sf0.01"]).collect()
    assert len(found) == len(docs)
    tested = [r for r in found if r["held_out"] and truth[r["doc_id"]] and any(map(str.isalpha, texts[r["doc_id"]] or ""))]
    assert len(tested) > 100
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in tested) / len(tested) > 0.95
    for r in found:
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, texts[r["doc_id"]] or "")))


def test_odd_texts_and_models_without_labels(spark):
    docs = odd_documents(spark)
    model = fit_languages(docs)
    assert model.languages == ("en",)
    found = docs.select("text", language_of(docs, model).alias("found")).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r["found"]["lang"] == ("en" if r["text"] and any(map(str.isalpha, r["text"])) else "und")
    unlabelled = fit_languages(documents(spark, ["some text"]))
    assert docs.select(language_of(docs, unlabelled)["lang"]).distinct().collect() == [("und",)]
    assert fit_languages(no_documents(spark)).languages == ()


def every_cut(word: str, vocabulary: UnigramVocabulary) -> int:
    """Tokens of the best of all ways to cut a word, found by trying each."""
    best = (float("-inf"), 0)
    for mask in range(1 << (len(word) - 1)):
        edges = [0, *(i + 1 for i in range(len(word) - 1) if mask >> i & 1), len(word)]
        score, tokens = 0.0, 0
        for a, b in pairwise(edges):
            piece = word[a:b]
            spelled = len(piece.encode()) * BYTE_SCORE if b - a == 1 else float("-inf")
            known = vocabulary.scores.get(piece, float("-inf"))
            score += max(known, spelled)
            tokens += 1 if known > spelled else len(piece.encode())
        best = max(best, (score, tokens))
    return best[1]


def test_token_counts_equal_the_best_of_all_cuts():
    rng = random.Random(8)
    pieces = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 4))) for _ in range(25)} - {"é"}
    scores = {p: -rng.uniform(1, 15) for p in {*pieces, WORD_START, WORD_START + "ab"}}
    vocabulary = UnigramVocabulary(scores, max(map(len, scores)))
    words = {"".join(rng.choice("abéz") for _ in range(rng.randint(1, 8))) for _ in range(150)}
    assert vocabulary.count_words(words) == {w: every_cut(WORD_START + w, vocabulary) for w in words}


def fewest_cost(word: str, scores: dict[str, float]) -> int:
    """Tokens of the best cut of a word, by a search from its end."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for begin in range(len(word) - 1, -1, -1):
        width = len(word[begin].encode())
        cuts = [(best[len(word) - begin - 1][0] + width * BYTE_SCORE, best[len(word) - begin - 1][1] + width)]
        for end in range(begin + 1, len(word) + 1):
            if word[begin:end] in scores:
                cost, tokens = best[len(word) - end]
                cuts.append((cost + scores[word[begin:end]], tokens + 1))
        best.append(max(cuts))
    return best[-1][1]


def test_token_counts_of_tables(spark, sample_dirs):
    """All counts of a table equal those of plain searches with the fitted probabilities."""
    root = sample_dirs["sf0.001"]
    docs = table(root, "documents")
    pieces = sentencepiece_pieces(queries.tokenizer_file("piece_bpe_32k.model"))
    vocabulary, _ = fit_unigram(spark.read.parquet(f"{root}/documents.parquet"), pieces)
    tokens = cache(lambda word: fewest_cost(WORD_START + word, vocabulary.scores))
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in queries.token_counts(spark, root).collect()}
    texts = {key: (text_or_none(text) or "").split() for key, text in zip(docs["doc_id"], docs["text"], strict=True)}
    assert found == {key: (len(words), sum(map(tokens, words))) for key, words in texts.items()}


def test_fitted_probabilities_make_the_corpus_likelier(spark):
    texts = ["banana bandana banana", "ban ana band", None, "", "anab " * 40]
    pieces = [WORD_START, "a", "n", "b", "d", "an", "ban", "ana", WORD_START + "ban", WORD_START + "anab"]
    vocabulary, likelihoods = fit_unigram(documents(spark, texts), pieces, rounds=5)
    assert len(likelihoods) == 5 and likelihoods == sorted(likelihoods) and likelihoods[1] > likelihoods[0]
    assert abs(sum(math.exp(score) for score in vocabulary.scores.values()) - 1) < 1e-9
    assert max(vocabulary.scores, key=vocabulary.scores.get) == WORD_START + "anab"
    assert fit_unigram(no_documents(spark), pieces) == (UnigramVocabulary.from_pieces(pieces), [])


def test_token_counts_of_odd_texts(spark):
    vocabulary = UnigramVocabulary.from_pieces([WORD_START + "one", WORD_START, "e", "o", "n", "one"])
    docs = odd_documents(spark)
    found = count_tokens(docs, vocabulary)
    assert found.count() == docs.count()
    assert found.where("doc_id = 4").collect() == [(4, 1, 1)] * 2
    assert found.where("doc_id <= 3").groupBy().sum("n_tokens").first()[0] == 0
    assert count_tokens(no_documents(spark), vocabulary).count() == 0
    with pytest.raises(ValueError):
        UnigramVocabulary.from_pieces([])
