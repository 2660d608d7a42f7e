"""Alignment of two tokenizers over a corpus: which tokens stand for the same bytes, and how widely.

Both vocabularies cut a text; wherever a token of each ends at the same byte, a
group ends, and the tokens of a group are linked. Documents are taken in
blocks. A block keeps an inverted index: for each linked pair of ids a
compressed bitmap of its documents, split in planes that hold the binary
digits of how often the pair is linked in each document. The planes of a pair
joined by OR and counted give its documents; summed over blocks, its count in
the corpus. The counts go back to the blocks' postings, whose planes hand them
to the documents. Only pairs and counts are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.llm.session import stored
from revplan.llm.vocabularies import byte_ranks

# A block ends with the first batch that brings it to so many documents or links.
BLOCK_DOCUMENTS = 4_096
BLOCK_LINKS = 3_000_000
WORDS_KEPT = 300_000
# Both vocabularies start a token at a single space between two other characters.
WORD_STARTS = re.compile(r"(?<=\S) (?=\S)")
WORD_START = "▁"
# How byte-level vocabularies cut a text before they look for tokens.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXT_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


class TokenizerPair:
    """A byte-level vocabulary (A) and a SentencePiece one with byte fallback (B), applied to the same texts."""

    def __init__(self, byte_level_file: str, pieces_file: str):
        import sentencepiece
        import tiktoken

        ranks = byte_ranks(byte_level_file)
        self.a = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(WORD_START, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_length, self.b_length = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        numbers = [*map(str, range(max(len(self.a_bytes), len(self.b_bytes))))]
        self.digits = np.array([*map(len, numbers)])
        self.inside, self.bar, self.semicolon = (np.array([n + mark for n in numbers], object) for mark in ",|;")
        self.known: dict[str, tuple[bytes, bytes, bytes] | None] = {}

    def spelled_by_both(self, word: str) -> bool:
        a = self.a.encode_ordinary(" " + word)
        both = b"".join([self.a_bytes[i] for i in a]), b"".join([self.b_bytes[i] for i in self.b.encode(word)])
        return both[0] == both[1] == b" " + word.encode()

    def learn(self, words: list[str]) -> None:
        """Align new words; those that one of the vocabularies spells in other bytes are known as None."""
        # Words without white space at their ends don't join their neighbours, so A encodes them in one go.
        apart = [word for word in words if word[0].isspace() or word[-1].isspace()]
        joined = [word for word in words if not (word[0].isspace() or word[-1].isspace())] if apart else words
        words = joined + apart
        found = [self.a.encode_ordinary(text) for text in [" ".join(["", *joined]), *[" " + word for word in apart]]]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (found, self.b.encode(words, num_threads=1)))
        text = (" " + " ".join(words)).encode()
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        if any(b"".join([token[i] for i in ids.tolist()]) != text for ids, token in ((a, self.a_bytes), (b, self.b_bytes))):
            good = [word for word in words if self.spelled_by_both(word)]
            self.known.update(dict.fromkeys(set(words).difference(good)))
            if good:
                self.learn(good)
            return
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        # A group ends where tokens of both do; it has so many of each, after those of the groups before.
        at = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[at] == a_ends)
        b_last = at[a_last]
        a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_group, b_group = np.repeat(np.arange(len(a_last)), a_size), np.repeat(np.arange(len(b_last)), b_size)
        b_first = b_last - b_size + 1
        # Every token of A meets all of B's in its group.
        links = b_size[a_group]
        within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        pairs = (np.repeat(a, links) << 32 | b[np.repeat(b_first[a_group], links) + within]).tobytes()
        # Groups spelled out: A's ids, a bar, B's ids, a semicolon.
        ids = np.empty(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + b_first[a_group]], ids[np.arange(len(b)) + a_last[b_group] + 1] = a, b
        spelled = self.inside[ids]
        for last, mark in ((a_last + b_first, self.bar), (a_last + b_last + 1, self.semicolon)):
            spelled[last] = mark[ids[last]]
        letters = np.cumsum(self.digits[ids] + 1)
        groups = "".join(spelled.tolist()).encode()

        group = np.searchsorted(a_ends[a_last], ends)
        counts = np.stack([a_last[group] + 1, b_last[group] + 1, group + 1], axis=1)
        sizes = np.diff(counts, axis=0, prepend=np.zeros((1, 3), np.int64)).tobytes()
        pair_ends = (8 * np.cumsum(a_size * b_size)[group]).tolist()
        letter_ends = letters[a_last[group] + b_last[group] + 1].tolist()
        pair_begin = letter_begin = 0
        for number, (word, pair_end, letter_end) in enumerate(zip(words, pair_ends, letter_ends, strict=True)):
            self.known[word] = sizes[24 * number:24 * number + 24], pairs[pair_begin:pair_end], groups[letter_begin:letter_end]
            pair_begin, letter_begin = pair_end, letter_end

    def align_texts(self, texts: list[str | None]) -> list[list[tuple[bytes, bytes, bytes]]]:
        """The aligned words of each text, with a space put before it; none if one of them isn't spelled by both.

        A word comes as its numbers of tokens and groups, its linked pairs and its groups spelled out.
        """
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        split = [WORD_STARTS.split(text) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            self.learn(new)
        found = [[self.known[word] for word in words] for words in split]
        return [[] if None in words else words for words in found]


def link_planes(pairs: np.ndarray, docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Distinct pairs, their numbers of documents, and the planes of their bitmaps.

    A bitmap has ``width`` bytes, of which only those with a set bit are kept:
    a plane has their places (pair number x width + byte) and values.
    """
    distinct, number = np.unique(pairs, return_inverse=True)
    links, times = np.unique(number * (width * 8) + docs, return_counts=True)
    place, bit = links >> 3, np.left_shift(1, links & 7).astype(np.uint8)

    def packed(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, value = place[chosen], bit[chosen]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        return at[starts], np.bitwise_or.reduceat(value, starts) if len(starts) else value

    planes = [packed((times >> digit & 1).astype(bool)) for digit in range(int(times.max()).bit_length())] if len(times) else []
    merged = np.zeros(len(distinct), np.int64)
    if planes:
        places, values = np.concatenate([p for p, _ in planes]), np.concatenate([v for _, v in planes])
        order = np.argsort(places, kind="stable")
        starts = np.flatnonzero(np.diff(places[order], prepend=-1))
        union = np.bitwise_or.reduceat(values[order], starts)
        np.add.at(merged, places[order][starts] // width, np.bitwise_count(union).astype(np.int64))
    return distinct, merged, planes


def packed_array(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def unpacked_array(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


BLOCK_SCHEMA = ("block long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, "
                "pairs binary, documents binary, planes array<struct<places:binary,values:binary>>")


def index_blocks(docs: DataFrame, tokenizers: tuple[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents with their alignment figures and the inverted index of their linked pairs."""

    def close(rows: list[tuple], links: list[bytes], block: int) -> pd.DataFrame:
        width = len(rows) // 8 + 1
        pairs = np.frombuffer(b"".join(links), np.int64)
        owner = np.repeat(np.arange(len(rows)), [len(own) // 8 for own in links])
        distinct, documents, planes = link_planes(pairs, owner, width)
        stored_planes = [{"places": packed_array(np.diff(places, prepend=0)), "values": packed_array(values)} for places, values in planes]
        return pd.DataFrame({"block": [block], "docs": [[dict(zip(TEXT_COLUMNS, row, strict=True)) for row in rows]],
                             "pairs": [packed_array(np.diff(distinct, prepend=0))], "documents": [packed_array(documents)],
                             "planes": [stored_planes]})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = TokenizerPair(*tokenizers)
        block = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        links: list[bytes] = []
        held = 0
        for batch in batches:
            names = [None if pd.isna(name) else int(name) for name in batch["doc_id"]]
            for name, words in zip(names, both.align_texts(list(batch["text"])), strict=True):
                sizes, pairs, groups = zip(*words, strict=True) if words else ((), (), ())
                n_a, n_b, n_groups = np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 3).sum(axis=0).tolist()
                own = b"".join(pairs)
                digest = hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if words else ""
                rows.append((name, n_a, n_b, n_groups, len(own) // 8, digest))
                links.append(own)
                held += len(own) // 8
                if len(rows) >= BLOCK_DOCUMENTS or held >= BLOCK_LINKS:
                    yield close(rows, links, block)
                    block, rows, links, held = block + 1, [], [], 0
        if rows:
            yield close(rows, links, block)

    slim = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInPandas(index, BLOCK_SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Linked pairs of the corpus: ``pair``, ``documents`` that link it, and whether that is its A id's ``best``."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, documents in zip(batch["pairs"], batch["documents"], strict=True):
                yield pd.DataFrame({"pair": np.cumsum(unpacked_array(pairs, "i8")), "documents": unpacked_array(documents, "i8")})

    counts = blocks.select("pairs", "documents").mapInPandas(listed, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def align_tokenizers(docs: DataFrame, byte_level_file: str, pieces_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two vocabularies' tokens of every whole text line up.

    A row per document: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, its links whose pair no other pair of the same A
    id exceeds in documents; ``count_sum``, the documents of all its links'
    pairs; and ``groups_sha256`` over the groups spelled out in ids.

    Texts that are null or empty, or whose bytes one of the vocabularies
    changes, have no tokens: all figures are 0 and the hash is empty. Repeated
    rows count as documents of their own.
    """
    blocks = stored(index_blocks(docs, (byte_level_file, pieces_file), key, text))

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, pairs in zip(batch["block"], batch["pairs"], strict=True):
                yield pd.DataFrame({"block": block, "pair": np.cumsum(unpacked_array(pairs, "i8"))})

    scores = blocks.select("block", "pairs").mapInPandas(wanted, "block long, pair long").join(pair_counts(blocks), "pair")

    def hand_out(index: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame(list(index["docs"].iloc[0]), columns=TEXT_COLUMNS)
        found = found.sort_values("pair")
        value = np.stack([found["documents"].to_numpy(np.int64), found["best"].to_numpy(np.int64)])
        width, total = len(rows) // 8 + 1, np.zeros((2, (len(rows) // 8 + 1) * 8), np.int64)
        for digit, plane in enumerate(index["planes"].iloc[0]):
            places, bits = np.cumsum(unpacked_array(plane["places"], "i8")), unpacked_array(plane["values"], "u1")
            for bit in range(8):
                at = places[(bits >> bit & 1).astype(bool)]
                doc = at % width * 8 + bit
                for row in range(2):
                    total[row] += np.bincount(doc, value[row][at // width], total.shape[1]).astype(np.int64) << digit
        rows["count_sum"], rows["n_best"] = total[:, :len(rows)]
        return rows.astype({"doc_id": "Int64"})

    return blocks.select("block", "docs", "planes").groupBy("block").cogroup(scores.groupBy("block")).applyInPandas(
        hand_out, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
