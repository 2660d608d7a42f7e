"""SimHash classes against all pairs, and edit fingerprints on edited texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from corpus_samples import SENTENCE, documents, no_documents, odd_documents, table, text_or_none

from revplan.llm import queries
from revplan.llm.edit_embedding import (
    continued_fingerprints, cut_fingerprints, edit_fingerprint, edit_fingerprints, likeness, near_copies, near_copy,
)
from revplan.llm.simhash import BkTree, near_classes, one_of_each_class, simhash, simhash_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_simhash(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_classes(ids: list[int], prints: list[int], radius: int) -> dict[int, int]:
    """Smallest id reachable, by comparing every pair."""
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.array(ids)
    while True:
        low = np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (low == label).all():
            return dict(zip(ids, label.tolist(), strict=True))
        label = low


def test_simhash_classes_equal_all_pairs(spark, sample_dirs):
    for name in ("sf0.001", "odd"):
        docs = table(sample_dirs[name], "documents")
        prints = [expected_simhash(text_or_none(t)) for t in docs["text"]]
        classes = expected_classes(docs["doc_id"].tolist(), prints, 4)
        found = queries.simhash_components(spark, sample_dirs[name]).toPandas()
        assert len(found) == len(docs)
        assert dict(zip(found["doc_id"], found["fingerprint"])) == {
            i: f"{p:016x}" for i, p in zip(docs["doc_id"], prints, strict=True)}
        assert dict(zip(found["doc_id"], found["component_id"])) == classes


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    """Many fingerprints around few centres, in parts of a few rows, with chains of links."""
    monkeypatch.setattr("revplan.llm.simhash.PART_ROWS", 8)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = [0, (1 << 64) - 1]
    for _ in range(300):
        value = rng.choice(centres + prints[-20:])
        for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 9])):
            value ^= 1 << bit
        prints.append(value)
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    found = near_classes(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    classes = expected_classes(list(range(len(prints))), prints, 4)
    by_print = {p: classes[i] for i, (_, p) in enumerate(rows)}
    assert {r["fingerprint"]: r["component_id"] for r in found} == by_print


def test_bk_tree_finds_all_within_radius():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    asked = rng.integers(0, 1 << 12, 50).astype(np.uint64)
    for radius in (0, 2, 4):
        found = {(int(q), node) for node, near in BkTree(prints).search(asked, radius) for q in near}
        close = np.bitwise_count(asked[:, None] ^ prints[None, :]) <= radius
        assert found == set(zip(*(x.tolist() for x in np.nonzero(close)), strict=True))


def test_one_document_of_each_class_stays(spark):
    docs = odd_documents(spark)
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    classes = {r["component_id"] for r in simhash_classes(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(classes)
    assert one_of_each_class(no_documents(spark)).count() == 0
    keyless = documents(spark, ["alone", "alone", None], [None, None, None])
    assert one_of_each_class(keyless).count() == 2


def test_simhash_of_odd_texts():
    assert simhash(None) == simhash("") == simhash(" \t\r") == 0
    assert simhash("One  two") == simhash("one\ntwo") == xxhash.xxh64(b"one two", seed=42).intdigest()


def test_edited_texts_keep_their_fingerprint_near():
    rng = random.Random(1)
    words = [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('nrlst')}{rng.randrange(50)}" for _ in range(400)]
    text = " ".join(rng.choice(words) for _ in range(1_500))
    other = " ".join(rng.choice(words) for _ in range(1_500))
    edited = text[:900] + "x" + text[900:4_000] + text[4_003:]
    assert edit_fingerprint(text) == edit_fingerprint(str(text))
    assert likeness(edit_fingerprint(text), edit_fingerprint(edited)) > 0.8
    assert near_copy(edit_fingerprint(text), edit_fingerprint(edited))
    assert likeness(edit_fingerprint(text), edit_fingerprint(other)) < 0.3
    assert not near_copy(edit_fingerprint(text), edit_fingerprint(other))
    assert edit_fingerprint(None) == edit_fingerprint("") == ""
    assert likeness("", "") == 1.0 and likeness("", edit_fingerprint("a")) == 0.0


def test_a_dropped_word_leaves_texts_alike():
    """Made-up texts without their first word are one word from the whole text, so nearly all must stay near copies."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(200)]
    pairs = [(edit_fingerprint(t), edit_fingerprint(t.split(" ", 1)[1])) for t in texts]
    assert sum(likeness(a, b) >= 0.8 for a, b in pairs) >= 190
    assert sum(near_copy(a, b) for a, b in pairs) >= 180


def test_bands_find_edits_anywhere():
    """Made-up texts with a tenth replaced at the start, middle or end: whoever is alike enough shares a band."""
    rng = random.Random(8)
    for place in (0.0, 0.45, 0.9):
        alike = found = 0
        for size in range(1_000, 3_000, 10):
            text, other = ("".join(rng.choices("abcdeghilmnorstu ", k=size)) for _ in range(2))
            start, end = int(size * place), int(size * place) + size // 10
            one, two = edit_fingerprints([text, text[:start] + other[start:end] + text[end:]])
            alike += likeness(one, two) >= 0.8
            found += near_copy(one, two)
        assert alike > 50 and found >= 0.97 * alike


def test_fingerprints_do_not_depend_on_the_batch():
    texts = [SENTENCE * n for n in range(40)] + [None, "", "a", "é\U0001f600" * 900]
    assert edit_fingerprints(texts) == [edit_fingerprint(t) for t in texts]


def test_continued_walks_equal_walks_of_the_whole_text():
    texts = [SENTENCE * n for n in (0, 1, 3, 40, 300)] + ["a", "ab", "abc", None] + [f"{n} {SENTENCE}" * 5 for n in range(30)]
    endings = ["", "x", "é" * 70, "tail " * 900] * 10
    cuts = [len(text or "") * 2 // 3 for text in texts]
    prints, steps = cut_fingerprints(texts, cuts)
    assert prints == edit_fingerprints(texts)
    whole = [(text or "")[:cut] + ending for text, cut, ending in zip(texts, cuts, endings)]
    assert continued_fingerprints(prints, steps, endings[:len(texts)]) == edit_fingerprints(whole)


def test_near_copies_form_classes(spark):
    rng = random.Random(2)
    long = [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(3)]
    texts = [long[0], long[1], long[0][:700] + "?" + long[0][701:], long[2], long[1], None, "", None]
    found = near_copies(documents(spark, texts, [5, 2, 3, 4, 9, 6, 7, None])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, 2: 2, 9: 2, 4: 4, 6: 6, 7: 6, None: 6}
    assert near_copies(no_documents(spark)).count() == 0
    assert near_copies(odd_documents(spark)).count() == odd_documents(spark).count()


def test_edit_fingerprints_of_a_table(spark, sample_dirs):
    """Every document meets the next one in falling key order, whatever task holds it."""
    for name in ("sf0.001", "odd"):
        docs = table(sample_dirs[name], "documents").sort_values("doc_id", ascending=False)
        texts = [text_or_none(t) or "" for t in docs["text"]]
        found = queries.edit_fingerprints(spark, sample_dirs[name]).toPandas().set_index("doc_id")
        assert len(found) == len(docs)
        for at, (key, text) in enumerate(zip(docs["doc_id"], texts, strict=True)):
            follower = texts[(at + 1) % len(texts)]
            edited = text[:len(text) - len(text) // 3] + follower[:len(text) // 3]
            row = found.loc[key]
            assert row["n_chars"] == len(text)
            assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert row["fingerprint"] == edit_fingerprint(text)
            assert row["near_edited"] == likeness(edit_fingerprint(text), edit_fingerprint(edited))
            assert row["near_next"] == likeness(edit_fingerprint(text), edit_fingerprint(follower))
        assert found["near_edited"].mean() > found["near_next"].mean() + 0.3


def test_shared_sentence_is_no_copy():
    assert likeness(edit_fingerprint(SENTENCE + "a b c " * 200), edit_fingerprint(SENTENCE + "k l m n " * 200)) < 0.5


def test_near_copies_lose_no_link(spark):
    """Chains of ever more edited texts, made up for the test: classes equal those of comparing every pair."""
    rng = random.Random(4)
    texts = []
    for _ in range(8):
        text = " ".join(rng.choice("red blue green old new tall small house river tree".split()) for _ in range(60))
        for _ in range(12):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice("xyz") * rng.randrange(12) + text[at + rng.randrange(12):]
            texts.append(text)
    rng.shuffle(texts)
    prints = [edit_fingerprint(t) for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and near_copy(prints[a], prints[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want and 8 <= len(set(want)) < len(texts)
