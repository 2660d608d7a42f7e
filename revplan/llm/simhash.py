"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree in some of their blocks. Cutting
the 64 bits into ``radius + 2`` blocks leaves at least two untouched, so
grouping fingerprints by every pair of blocks brings each link into some
group. A group is searched with a BK-tree, whose children hang on edges named
by their Hamming distance to the parent: a search at distance ``d`` only
follows edges from ``d - radius`` to ``d + radius``. Groups that many
fingerprints share are cut into parts, and each pair of parts is searched on
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revplan.llm.components import connected_components
from revplan.llm.session import ROW_IDENTITY, row_identity, stored

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Most fingerprints in one part of a group; a search holds two parts.
PART_ROWS = 4_096


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint; a bit is set if it is in over half of the shingle hashes."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    begins = (ends - np.fromiter(map(len, found), np.int64, len(found)) - 1).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(begins, ends[words - 1:])] or [digest(line, HASH_SEED)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(np.count_nonzero(bits, axis=0) * 2 > len(hashes)).tobytes())


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; null and blank texts give 0."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([simhash(t, words) for t in batch], np.uint64).view(np.int64))

    return hashed(F.col(text))


class BkTree:
    """Fingerprints in a tree whose edges are Hamming distances to the parent."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.children: dict[int, dict[int, int]] = {}
        waiting = [(0, np.arange(1, len(prints)))] if len(prints) else []
        while waiting:
            parent, below = waiting.pop()
            distance = np.bitwise_count(prints[below] ^ prints[parent])
            edges = self.children[parent] = {}
            for d in np.unique(distance).tolist():
                group = below[distance == d]
                edges[d] = int(group[0])
                waiting.append((edges[d], group[1:]))

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each tree node met, the positions of the queries within ``radius`` of it."""
        waiting = [(0, np.arange(len(queries)))] if len(self.prints) else []
        while waiting:
            node, asking = waiting.pop()
            distance = np.bitwise_count(queries[asking] ^ self.prints[node]).astype(np.int64)
            yield node, asking[distance <= radius]
            for edge, child in self.children[node].items():
                following = asking[np.abs(distance - edge) <= radius]
                if len(following):
                    waiting.append((child, following))


def star_links(prints: np.ndarray, names: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected within ``radius``, each to the smallest name of its class."""
    label = np.arange(len(prints))
    for node, near in BkTree(prints).search(prints, radius):
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = label[node]
    low = np.full(len(prints), np.iinfo(np.int64).max)
    np.minimum.at(low, label, names)
    linked = low[label] != names
    return names[linked], low[label][linked]


def near_classes(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` and ``component_id`` for a table of ``doc_id`` and ``fingerprint``.

    Fingerprints are linked when at most ``radius`` bits differ, and a class
    holds all that links reach; ``component_id`` is its smallest doc_id. Equal
    fingerprints are searched once, however many documents share them. A
    class whose documents all have a null id has a null component.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("name")))
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for b in (*x, *y)) for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(signed)]))
    keyed = distinct.where("name is not null").select("fingerprint", "name", keys.alias("key")).select(
        "fingerprint", "name", F.col("key.blocks").alias("blocks"), F.col("key.bits").alias("bits"))
    # Stored, so that the join below can deal one group's fingerprints to several tasks.
    shared = stored(keyed.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    met = keyed.join(shared, ["blocks", "bits"]).withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    group = ["blocks", "bits", "low", "high"]
    met = met.select("blocks", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint", "name").repartition(*group).sortWithinPartitions(*group)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, group):
            prints_ = rows["fingerprint"].to_numpy().view(np.uint64)
            names = rows["name"].to_numpy()
            new = (rows[group].to_numpy()[1:] != rows[group].to_numpy()[:-1]).any(axis=1)
            edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
            sizes = np.diff(edges)
            pairs = edges[:-1][sizes == 2]
            close = pairs[np.bitwise_count(prints_[pairs] ^ prints_[pairs + 1]) <= radius]
            found = [(names[close], names[close + 1])]
            found += [star_links(prints_[a:a + n], names[a:a + n], radius)
                      for a, n in zip(edges[:-1][sizes > 2], sizes[sizes > 2])]
            yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    classes = connected_components(met.mapInPandas(search, "a long, b long"))
    return distinct.join(classes, F.col("name") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id"))


def whole_groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut anew so that no group of equal ``group`` values is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[group].to_numpy()
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if held and (held[-1][group].to_numpy()[-1] != keys[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(starts):
            yield pd.concat([*held, batch.iloc[:starts[-1]]], ignore_index=True)
            held = []
            batch = batch.iloc[starts[-1]:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def simhash_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id`` and the row's identity for every row of ``docs``.

    Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows come out repeated, and other columns are left out. Rows with
    a null key belong to the class of their text; if no row with a key has
    that fingerprint, their component is null.
    """
    prints = stored(docs.select(F.col(key).alias("doc_id"), fingerprint(text, words).alias("fingerprint"),
                                *row_identity(F.col(key), F.col(text))))
    return prints.join(near_classes(prints, radius), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", *ROW_IDENTITY)


def one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                      radius: int = RADIUS) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each class, the document with the smallest key.

    Rows that repeat both key and text count as one document. Documents with a
    null key stay only where no document with a key is near, one for each
    fingerprint.
    """
    classes = simhash_classes(docs, key, text, words, radius)
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_IDENTITY)).alias("first")
    kept = classes.groupBy(group.alias("class")).agg(first).select("first.*").select(*ROW_IDENTITY)
    rows = docs.select(F.struct("*").alias("doc"), *row_identity(F.col(key), F.col(text)))
    return rows.join(kept, ROW_IDENTITY, "left_semi").dropDuplicates(ROW_IDENTITY).select("doc.*")
