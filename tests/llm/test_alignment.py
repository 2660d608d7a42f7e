"""Tokenizer alignment against a plain walk over both tokenizers' whole-text results."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import sentencepiece
from corpus_samples import documents, no_documents, odd_documents, table, text_or_none
from tokenizers import Tokenizer

from revplan.llm import queries
from revplan.llm.alignment import align_tokenizers

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
# Made up for the tests: white space of all kinds, marks that stand for a space, control tokens spelled out.
TRICKY = ["  two  spaces ", "line\nline\n\n next\ttab", "it's we'll 'quoted' 12345 x9", "▁mark", "a ▁ b", "<|endoftext|> <s> </s> <0x41>",
          "\x00\x1c \x1c a", "é é é Å ﬁ", "日本語 テキスト　全角", " nbsp   line", "end ", " begin", " ", "\n", "👩‍👩‍👧 👍🏽"]


def files() -> tuple[str, str]:
    return queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Expected figures of each text, from the tokenizers' own results on it as a whole."""
    a, b = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}
    links, facts = [], []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_tokens = [bytes(letter[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not (b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode()):
            a_ids, b_ids, a_tokens, b_tokens = [], [], [], []
        a_end, b_end = list(accumulate(map(len, a_tokens))), list(accumulate(map(len, b_tokens)))
        cuts = sorted(set(a_end) & set(b_end))
        place = {end: i for i, end in enumerate(cuts)}
        groups: list[tuple[list[int], list[int]]] = [([], []) for _ in cuts]
        for ids, ends, side in ((a_ids, a_end, 0), (b_ids, b_end, 1)):
            at = 0
            for token, end in zip(ids, ends, strict=True):
                groups[at][side].append(token)
                at += end in place
        links.append([(x, y) for mine, other in groups for x in mine for y in other])
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        facts.append((len(a_ids), len(b_ids), len(groups), len(links[-1]), hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    count = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [(*fact[:4], sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own), fact[4])
            for fact, own in zip(facts, links, strict=True)]


def test_alignment_of_tables(spark, sample_dirs):
    for sample in ("sf0.001", "odd"):
        docs = table(sample_dirs[sample], "documents")
        want = dict(zip(docs["doc_id"], plain_alignment([text_or_none(t) for t in docs["text"]]), strict=True))
        got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in queries.tokenizer_alignment(spark, sample_dirs[sample]).collect()}
        assert got == want


def test_tricky_texts_and_repeated_rows(spark):
    texts = [*TRICKY, *TRICKY[:3], None, "", "the the the cat's " * 50]
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in align_tokenizers(documents(spark, texts), *files()).collect()}
    want = plain_alignment(texts)
    assert got == {i: row for i, row in enumerate(want, 1)}
    assert got[4] == got[len(texts) - 1] == (0, 0, 0, 0, 0, 0, "")
    odd = odd_documents(spark)
    assert align_tokenizers(odd, *files()).count() == odd.count()
    assert align_tokenizers(no_documents(spark), *files()).count() == 0
