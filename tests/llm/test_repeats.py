"""Removal of repeated strings against a count of every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from corpus_samples import documents, no_documents, odd_documents, table, text_or_none

from revplan.llm import queries
from revplan.llm.repeats import anchored_runs, clean_documents, without_repeats


def expected(texts: list[str | None], width: int) -> list[tuple[bytes, int, int, int]]:
    """What is left, bytes, bytes removed and stretches removed, from all strings of ``width`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + width]) for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone, reach = bytearray(len(d)), 0
        for i in range(len(d)):
            if i + width <= len(d) and seen[hash(d[i:i + width])] > 1:
                reach = i + width
            gone[i] = i < reach
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(c for c, g in zip(d, gone, strict=True) if not g), len(d), sum(gone), spans))
    return out


def test_repeated_strings_of_a_table(spark, sample_dirs):
    for name in ("sf0.001", "odd"):
        docs = table(sample_dirs[name], "documents")
        found = queries.repeated_strings_removed(spark, sample_dirs[name]).toPandas().set_index("doc_id")
        assert len(found) == len(docs)
        results = expected([text_or_none(t) for t in docs["text"]], 200)
        assert any(r[2] for r in results)
        for key, (kept, *counts) in zip(docs["doc_id"], results, strict=True):
            assert found.loc[key, ["n_bytes", "n_removed", "n_spans"]].tolist() == counts
            assert found.loc[key, "kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_passages_with_edited_edges_and_own_overlaps(spark, monkeypatch):
    """Shared passages around the limit, cut anywhere, in texts of few letters."""
    monkeypatch.setattr("revplan.llm.repeats.PART_ROWS", 3)
    rng = random.Random(4)
    letters = lambda n, of="abcdefghijklmnop é": "".join(rng.choice(of) for _ in range(n))
    passages = [letters(n) for n in (39, 40, 41, 80, 300)] + ["ab" * 60, "z" * 41]
    texts = [None, "", "z" * 39, "z" * 40, "z" * 500, "q" * 40, "q" * 41]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(6)):
            passage = rng.choice(passages)
            begin = rng.choice([0, 0, rng.randrange(len(passage))])
            parts += [passage[begin:begin + rng.choice([40, 60, 400])], letters(rng.randrange(30))]
        texts.append("".join(parts))
    docs = documents(spark, texts)
    found = {r["doc"]["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
             for r in without_repeats(docs, width=40).collect()}
    assert found == dict(enumerate(expected(texts, 40), 1))


def test_repeated_rows_and_missing_keys(spark):
    texts = ["p" + "0123456789" * 30, "p" + "0123456789" * 30, "alone " * 2, "alone " * 2, None]
    docs = documents(spark, texts, [1, 1, None, None, 3])
    rows = without_repeats(docs).collect()
    assert len(rows) == 5
    assert {bytes(r["kept"]) for r in rows if r["doc"]["doc_id"] == 1} == {b""}
    assert {bytes(r["kept"]) for r in rows if r["doc"]["doc_id"] is None} == {b"alone alone "}


def test_clean_documents_keeps_rows_and_columns(spark):
    docs = odd_documents(spark)
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    rows = cleaned.collect()
    assert len(rows) == docs.count()
    assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in rows)
    assert clean_documents(no_documents(spark)).count() == 0
    # A cut inside a two-byte letter drops the letter.
    shared = "0123456789" * 21
    left = clean_documents(documents(spark, ["é" + shared, "ĩ" + shared, "è" + shared])).collect()
    assert all(r["text"].isprintable() and len(r["text"]) <= 1 for r in left)


def test_runs_of_a_text_taken_in_sections_cover_the_same_strings():
    data = random.Random(9).randbytes(5_000)
    whole, parts = anchored_runs(data, 50), anchored_runs(data, 50, most=700)
    for first, last, anchor in (whole, parts):
        assert first[0] == 0 and last[-1] == len(data) - 50 and (first[1:] == last[:-1] + 1).all() and len(first) == len(anchor)
    owner = [np.repeat(anchor, last - first + 1) for first, last, anchor in (whole, parts)]
    assert (owner[0] == owner[1]).all()
