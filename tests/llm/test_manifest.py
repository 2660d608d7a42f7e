"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

from corpus_samples import documents, no_documents, odd_documents, table
from pyspark.sql import functions as F

from revplan.llm import queries
from revplan.llm.manifest import digest, fold, manifest


def plain_hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values: object) -> str:
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes, and for each of them what stands before and after its way up."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    of_node = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            first = at - at % 16
            for leaf in of_node[at]:
                ways[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 16])))
        of_node = [sum(of_node[i:i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [plain_hash(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """Expected columns of each (doc_id, source, lang, n_chars, text)."""
    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([plain_leaf(*row) for row in groups[name]]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    found = {}
    for name, top in zip(names, tops, strict=True):
        for row, way in zip(groups[name], trees[name][1], strict=True):
            way = way + top
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = plain_leaf(*row[:4], text)
            for before, after in way:
                node = plain_hash(before, node, after)
            found[row[0]] = (plain_leaf(*row), trees[name][0], root, plain_hash(*[a + b for a, b in way]), node, node == root)
    return found


def test_manifest_of_tables_equals_a_plain_tree(spark, sample_dirs):
    for sample in ("sf0.01", "odd"):
        docs = table(sample_dirs[sample], "documents").astype(object)
        docs = docs.where(docs.notna(), None)
        rows = [(r.doc_id, r.source, r.lang, None if r.n_chars is None else int(r.n_chars), r.text) for r in docs.itertuples()]
        got = {r[0]: tuple(r)[1:] for r in queries.dataset_manifest(spark, sample_dirs[sample]).collect()}
        want = plain_manifest(rows)
        assert got == want
        assert 0.7 < sum(r[-1] for r in got.values()) / len(got) < 1


def test_trees_of_many_sizes_and_far_apart_keys(spark):
    rng = random.Random(4)
    sizes = {None: 1, "": 16, "a": 17, "B": 257, "é": 4097, "=": 2}
    rows = [(key, name, None, 1, "T") for name, size in sizes.items() for key in rng.sample(range(-10**12, 10**12), size)]
    df = spark.createDataFrame([(r[1], r[0]) for r in rows], "source string, key long").repartition(5)
    leaf = digest(F.col("key"), F.col("source"), F.lit(None), F.lit(1), F.lit("T"))
    found = manifest(df.withColumn("leaf", leaf)).select("key", "subroot", "root", fold(F.col("leaf"), F.col("siblings")).alias("folded"))
    want = plain_manifest(rows)
    for r in found.collect():
        assert (r["subroot"], r["root"], r["folded"]) == (want[r["key"]][1], want[r["key"]][2], r["root"])


def test_repeated_differing_and_keyless_rows(spark):
    docs = odd_documents(spark).select("source", F.col("doc_id").alias("key"), digest(F.col("text")).alias("leaf"), F.lit(1).alias("nodes_"))
    found = manifest(docs).withColumn("folded", fold(F.col("leaf"), F.col("siblings"))).collect()
    assert len(found) == docs.count() and {r["root"] for r in found} == {found[0]["root"]}
    assert all((r["folded"] == r["root"]) == (r["key"] is not None) for r in found)
    clash = documents(spark, ["x", "y", "z", "x"], [1, 1, 2, 1]).select("source", F.col("doc_id").alias("key"), digest(F.col("text")).alias("leaf"))
    good = [r["folded"] == r["root"] for r in manifest(clash).select("*", fold(F.col("leaf"), F.col("siblings")).alias("folded")).orderBy("leaf").collect()]
    assert len(good) == 4 and good.count(False) in (1, 2)
    empty = no_documents(spark).select("source", F.col("doc_id").alias("key"), digest(F.col("text")).alias("leaf"))
    assert manifest(empty).count() == 0
