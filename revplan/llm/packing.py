"""Packing of tokenized documents into fixed-length training sequences.

A document longer than a sequence fills whole sequences first. The remainders
are dealt into groups at random, and each group is packed by multiway
differencing: every remainder starts as a partition of its own, with one full
window and all others empty; the two partitions with the largest imbalance are
merged again and again, the fullest windows of one with the emptiest of the
other, until one partition is left whose windows are nearly equal. If a window
exceeds the capacity, the group is packed again with more windows.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.llm.vocabularies import byte_ranks

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 2
DOCUMENTS_PER_GROUP = 2_000
WORDS_KEPT = 1_000_000
END_OF_PART = "</w>"
# How the vocabulary's own pre-tokenizer cuts lower-cased words.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
# Python's split takes these for white space, the vocabulary doesn't.
SEPARATORS = regex.compile(r"[\x1C-\x1F]")
WORDS = regex.compile(r"\P{White_Space}+")
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def word_encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as little-endian unsigned 32-bit integers.

    White space never joins two tokens in this vocabulary, so every distinct
    word is encoded once and found in a table afterwards. The table is
    emptied when it holds ``WORDS_KEPT`` words. Special tokens that a text
    spells out are taken for what they say, as the vocabulary does by default.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tiktoken
    from tokenizers import Tokenizer

    @cache
    def whole_tokenizer() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_file)

    # Words are cut into parts already. White space never lies in one, so a line end can stand for the end of a part.
    ranks = byte_ranks(tokenizer_file, END_OF_PART, b"\n")
    part_tokenizer = tiktoken.Encoding("parts", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
    # The last token of every part has a mark of its own in the vocabulary.
    ends_part = np.zeros(max(ranks.values()) + 1, bool)
    ends_part[[number for token, number in ranks.items() if len(token) > 1 and token.endswith(b"\n")]] = True
    parts = regex.compile(WORD_PARTS)
    ids_of_part: dict[str, bytes] = {}
    ids_of_word: dict[str, bytes] = {}

    def encode_new(words: list[str]) -> None:
        # The vocabulary lowers characters one by one, so sigma has no other form at the end of a word.
        lower = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower().split("\n")
        cut = [[plain] if plain.isalpha() else parts.findall(plain) for plain in lower]
        new = list(set().union(*cut).difference(ids_of_part))
        ids = np.array(part_tokenizer.encode_ordinary("\n".join([*new, ""])), "<u4")
        ends = [0, *(4 * np.flatnonzero(ends_part[ids]) + 4).tolist()]
        coded = ids.tobytes()
        ids_of_part.update(zip(new, [coded[begin:end] for begin, end in pairwise(ends)], strict=True))
        ids_of_word.update(zip(words, [b"".join([ids_of_part[part] for part in each]) for each in cut], strict=True))
        for word, plain in zip(words, lower, strict=True):
            if "<|" in plain or not unicodedata.is_normalized("NFC", plain):
                ids = whole_tokenizer().encode(word, add_special_tokens=False).ids
                ids_of_word[word] = np.array(ids, "<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        if len(ids_of_word) > WORDS_KEPT:
            ids_of_word.clear()
            ids_of_part.clear()
        split = [WORDS.findall(text) if SEPARATORS.search(text) else text.split() for text in texts]
        new = list(set().union(*split).difference(ids_of_word))
        if new:
            encode_new(new)
        return [b"".join([ids_of_word[word] for word in words]) for words in split]

    return encode


def balanced_windows(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Window of each size by multiway differencing, and the window sums."""
    joined: list[tuple[int, int]] = []  # what each merged slot was made from

    def merge(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sums, slots = one[0] + two[0][::-1], np.maximum(one[1], two[1][::-1])
        for at in np.flatnonzero((one[1] >= 0) & (two[1][::-1] >= 0)):
            slots[at] = len(sizes) + len(joined)
            joined.append((int(one[1][at]), int(two[1][::-1][at])))
        order = np.argsort(sums, kind="stable")
        return sums[order], slots[order]

    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, slots = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], slots[-1] = size, item
        heap.append((-size, item, (sums, slots)))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        partition = merge(heapq.heappop(heap)[2], heapq.heappop(heap)[2])
        heapq.heappush(heap, (int(partition[0][0] - partition[0][-1]), made, partition))
        made += 1
    sums, slots = heap[0][2]
    window = np.empty(len(sizes), np.int64)
    for at, slot in enumerate(slots.tolist()):
        waiting = [slot] if slot >= 0 else []
        while waiting:
            slot = waiting.pop()
            if slot < len(sizes):
                window[slot] = at
            else:
                waiting.extend(joined[slot - len(sizes)])
    return window, sums


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each size, none above ``capacity``; sizes must not exceed it."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window, sums = balanced_windows(sizes, windows)
        if sums.max() <= capacity:
            return window
        windows += windows // 200 + 1


def document_pieces(docs: DataFrame, tokenizer_file: str, key: str, text: str, capacity: int) -> DataFrame:
    """Every document cut into full sequences and a remainder, with a running ``row`` in its task."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for number, ids in enumerate(encode([t or "" for t in batch["text"]])):
                ids = memoryview(ids + end)
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    out.append((number, start, len(piece) // 4, zlib.crc32(piece), tokens))
            found = pd.DataFrame(out, columns=["at", "start", "length", "ids_crc32", "doc_tokens"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy()[found.pop("at")])
            found["row"] = row + np.arange(len(found))
            row += len(found)
            yield found

    slim = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInPandas(cut, f"{PIECE_COLUMNS}, row long")


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, group_size: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    A row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there,
    without gaps). Every document ends with the end token, so null and empty
    texts have one token. Repeated rows and null keys are packed as often as
    they come.
    """
    groups = docs.count() // group_size + 1
    pieces = document_pieces(docs, tokenizer_file, key, text, capacity)
    dealt = F.pmod(F.xxhash64("row"), F.lit(groups))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        full = (rows["length"] == capacity).to_numpy()
        window = np.empty(len(rows), np.int64)
        window[full] = np.arange(full.sum())
        if not full.all():
            window[~full] = full.sum() + fill_windows(rows["length"].to_numpy()[~full], capacity)
        rows["sequence_id"] = window * groups + rows["group"]
        before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.assign(offset=before).drop(columns=["row", "group"])

    return pieces.withColumn("group", dealt).groupBy("group").applyInPandas(
        pack, f"{PIECE_COLUMNS}, sequence_id long, offset long")
