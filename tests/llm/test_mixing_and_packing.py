"""Source mixes against a direct calculation; packed pieces against the tokenizer itself."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_samples import documents, no_documents, odd_documents, table, text_or_none
from tokenizers import Tokenizer

from revplan.llm import queries
from revplan.llm.mixing import mix_sources, mixed_documents
from revplan.llm.packing import fill_windows, pack_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; full sources stop and the others share the excess, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), list(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > 2 * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_mix_of_a_table(spark, sample_dirs):
    for name in ("sf0.001", "odd"):
        docs = table(sample_dirs[name], "documents")
        size = {k: len(WORD.findall(text_or_none(t) or "")) for k, t in zip(docs["doc_id"], docs["text"], strict=True)}
        source = {k: text_or_none(s) for k, s in zip(docs["doc_id"], docs["source"], strict=True)}
        total = defaultdict(int)
        for key, words in size.items():
            total[source[key]] += words
        target = expected_targets(total)
        found = queries.source_mix(spark, sample_dirs[name]).collect()
        assert len(found) == len(docs)
        taken = defaultdict(int)
        for r in found:
            of = source[r["doc_id"]]
            assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[of])
            assert r["target"] == pytest.approx(target[of])
            assert 0 <= r["taken"] <= 2 * r["size"]
            taken[of] += r["taken"]
        assert all(abs(taken[s] - target[s]) <= 1 for s in target)
        again = queries.source_mix(spark, sample_dirs[name]).collect()
        assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)


def test_mixed_texts_hold_the_words_taken(spark):
    texts = [f"w{i} " * (i % 17) for i in range(120)] + [None, "", "last\nwords \x0b here"]
    docs = documents(spark, texts, sources=[("a", "b", None, "c")[min(3, i % 7)] for i in range(len(texts))])
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"] or ""))
        assert r["text"] is None or r["n_chars"] == len(r["text"])
    assert {k: v for k, v in words.items() if v} == {k: v for k, v in taken.items() if v}


def test_mix_of_odd_and_no_documents(spark):
    docs = odd_documents(spark)
    found = mix_sources(docs).collect()
    assert len(found) == docs.count()
    assert all(r["taken"] == 0 for r in found if not r["size"])
    mixed_documents(docs).collect()
    assert mix_sources(no_documents(spark)).count() == mixed_documents(no_documents(spark)).count() == 0
    blank = documents(spark, [None, "", " "], sources=["a", None, "a"])
    assert {r["taken"] for r in mix_sources(blank).collect()} == {0}


def check_pieces(pieces: list, texts: dict[int | None, list[str]], tokenizer: Tokenizer, capacity: int) -> None:
    """Every id of every text lies in one piece; sequences have no gaps, and there are few more than needed."""
    ids = {k: sorted(tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in of) for k, of in texts.items()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert by_doc.keys() == ids.keys()
    for key, own in by_doc.items():
        if len(ids[key]) > 1:  # repeated keys: as many tokens in all
            assert sum(p["length"] for p in own) == sum(map(len, ids[key]))
            continue
        end = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == end and p["doc_tokens"] == len(ids[key][0])
            end += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[key][0][p["start"]:end], "<u4").tobytes())
        assert end == len(ids[key][0])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    if capacity == 4_096:
        assert len(by_sequence) <= 1.02 * sum(p["length"] for p in pieces) / capacity + 1


def test_packed_tables_hold_every_token_once(spark, sample_dirs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for name in ("sf0.001", "odd"):
        docs = table(sample_dirs[name], "documents")
        texts = {k: [text_or_none(t) or ""] for k, t in zip(docs["doc_id"], docs["text"], strict=True)}
        check_pieces(queries.packed_sequences(spark, sample_dirs[name]).collect(), texts, tokenizer, 4_096)


def test_packing_of_odd_texts_in_small_windows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd_documents(spark)
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r["doc_id"]].append(r["text"] or "")
    check_pieces(pack_documents(docs, path, capacity=64, group_size=5).collect(), texts, tokenizer, 64)
    assert pack_documents(no_documents(spark), path).count() == 0
    marks = ["a <|endoftext|> b", "<|endoftext|>", "a<|startoftext|>b", "<|ENDOFTEXT|> <| x", "İstanbul ǅ ﬁ é ẞ", "it's o'clock ''s", "x​y　z\x85w\x1cq"]
    check_pieces(pack_documents(documents(spark, marks), path).collect(), {i: [t] for i, t in enumerate(marks, 1)}, tokenizer, 4_096)


def test_windows_are_nearly_equal_and_never_too_full():
    rng = np.random.default_rng(6)
    for sizes in (rng.integers(1, 4_096, 1_500), np.full(31, 2_049), np.array([4_095]), np.ones(50, np.int64)):
        window = fill_windows(sizes, 4_096)
        sums = np.bincount(window, weights=sizes)
        assert sums.max() <= 4_096
        assert len(sizes) != 1_500 or sums.max() - sums.min() <= 100
