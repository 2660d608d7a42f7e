"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, three rounds of random signs and a Hadamard
transform, turns a vector's direction, and its hash is the signed axis nearest
to the result. Near directions often share it. Each table has two rotations of
its own and keeps its vectors by the pair of their axes; a query looks into its
nearest pairs in every table, and all vectors found there are ranked by their
exact inner product.

How far a query looks depends on its own neighbours only. A first search finds
some that are near. Anything better has at least a certain cosine to the query,
and the second search looks into all pairs where the tables hold such a vector
with a set chance. So the chance to find a neighbour is the same in any table.

A much longer vector can win with a direction far from the query's. So every
query is also compared with the longest vectors of all, and the cosine that a
better vector needs follows from the shortest of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from revplan.llm.session import stored

TABLES = 24
# The chance to find a vector that is just near enough to be among a query's neighbours; nearer ones have a better one.
FOUND = 0.9
# The first search looks into so many tables for vectors with at least this cosine to the query.
FIRST_TABLES = 6
FIRST_COSINE = 0.4
SEED = 11
# Bits that number a signed axis.
AXIS_BITS = 16
# So many of the longest vectors of each dimension are compared with every query.
LONGEST = 1_000
# Lengths are told apart by steps of a sixteenth of a doubling.
LENGTH_STEPS = 16
# Random directions by which the reach of a search is measured.
TRIALS = 4_000
# Vectors of one bucket searched in one task; larger buckets are cut into parts.
PART_ROWS = 20_000


def hadamard(size: int) -> np.ndarray:
    """Hadamard matrix of a power of two, scaled to a rotation."""
    out = np.ones((1, 1))
    while len(out) < size:
        out = np.block([[out, out], [out, -out]]) / np.sqrt(2)
    return out


def rotated(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """Rows of ``vectors``, padded to a power of two, under a pseudo-rotation.

    A Hadamard transform falls into two of about the square root of its size,
    one along either side of the row laid out as a rectangle.
    """
    bits = max(0, vectors.shape[1] - 1).bit_length()
    width, tall = 1 << bits, 1 << bits // 2
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, rotation, width]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        sides = (out * flips).reshape(-1, width // tall) @ hadamard(width // tall)
        sides = sides.reshape(-1, tall, width // tall).swapaxes(1, 2).reshape(-1, tall) @ hadamard(tall)
        out = sides.reshape(-1, width)
    return out


@lru_cache
def reaches(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines from 0 to 1, and how far the pairs lie that must be looked into for each.

    A vector with that cosine to the query then lies in one of them, in at least
    one table, with the chance ``FOUND``. Random directions show how far it is.
    """
    rng, rows = np.random.default_rng([SEED, width]), np.arange(TRIALS)
    cosines = np.linspace(0, 1, 26)
    far = np.zeros((len(cosines), TRIALS))
    for _ in range(2):
        asked, other = (directions(rng.normal(size=(TRIALS, width))) for _ in range(2))
        other -= (other * asked).sum(axis=1, keepdims=True) * asked
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), np.finfo(float).tiny)
        for at, cosine in enumerate(cosines):
            near = cosine * asked + np.sqrt(1 - cosine ** 2) * other
            axis = np.abs(near).argmax(axis=1)
            far[at] += (np.abs(asked).max(axis=1) - asked[rows, axis] * np.sign(near[rows, axis])) ** 2
    return cosines, np.quantile(far, 1 - (1 - FOUND) ** (1 / TABLES), axis=1)


def pairs_to_probe(vectors: np.ndarray, table: int, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of axes of a table where vectors with such ``cosines`` to the rows are looked for: rows, first axes and second axes."""
    short = []
    for rotation in (2 * table, 2 * table + 1):
        turned = rotated(vectors, rotation)
        both = np.concatenate([turned, -turned], axis=1)
        short.append((both.max(axis=1, keepdims=True) - both) ** 2)
    reach = np.interp(cosines, *reaches(turned.shape[1]))
    who, first = np.nonzero(short[0] <= reach[:, None])
    at, second = np.nonzero(short[0][who, first][:, None] + short[1][who] <= reach[who, None])
    return who[at], first[at], second


def nearest_pairs(vectors: np.ndarray, table: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, its ``count`` nearest pairs of signed axes in a table: first axes and second axes.

    A pair is as far as the squares of what its axes fall short of the nearest ones.
    """
    ranked, short = [], []
    for rotation in (2 * table, 2 * table + 1):
        turned = rotated(vectors, rotation)
        both = np.concatenate([turned, -turned], axis=1)
        nearest = np.argpartition(-both, min(count, both.shape[1]) - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(both, nearest, 1), axis=1, kind="stable")
        ranked.append(np.take_along_axis(nearest, order, 1))
        near = np.take_along_axis(both, ranked[-1], 1)
        short.append((near[:, :1] - near) ** 2)
    # A pair of the i-th and j-th nearest axes has i * j pairs, itself included, that are no farther.
    places = np.arange(1, ranked[0].shape[1] + 1)
    first, second = np.nonzero(np.multiply.outer(places, places) <= count)
    far = short[0][:, first] + short[1][:, second]
    best = np.argsort(far, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(ranked[0], first[best], 1), np.take_along_axis(ranked[1], second[best], 1)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all its components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors brought to unit length."""
    out = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def nearest_codes(vector: str) -> Column:
    """The nearest pair of axes in each table, as one number: dimension and table, first axis, second axis.

    All but the second axis are the vector's bucket. Vectors of different dimensions never share one.
    """

    @F.pandas_udf("array<long>")
    def coded(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for size, rows in vectors.groupby(vectors.map(len)):
            unit = directions(np.array(rows.tolist(), np.float64))
            pairs = [nearest_pairs(unit, table, 1) for table in range(TABLES)]
            codes = np.hstack([((size * TABLES + t) << 2 * AXIS_BITS) + (one << AXIS_BITS) + two for t, (one, two) in enumerate(pairs)])
            for at, row in zip(rows.index, codes, strict=True):
                out[at] = row
        return out

    return coded(F.col(vector))


def probed_buckets(queries: DataFrame, tables: int = TABLES) -> DataFrame:
    """``queries`` once for each bucket where vectors with their ``cosine`` are looked for, with the second ``axes`` to look at there."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, alike in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(alike), 256):
                    rows = alike.iloc[start:start + 256]
                    unit = directions(np.array(rows["vector"].tolist(), np.float64))
                    for table in range(tables):
                        at, first, second = pairs_to_probe(unit, table, rows["cosine"].to_numpy())
                        begins = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(first, prepend=-1))
                        yield rows.iloc[at[begins]].drop(columns="cosine").assign(
                            bucket=first[begins] + ((size * TABLES + table) << AXIS_BITS), axes=np.split(second, begins[1:]))

    kept = queries.drop("cosine").schema.fields
    return queries.mapInPandas(hashed, StructType([*kept, StructField("bucket", LongType()), StructField("axes", ArrayType(LongType()))]))


def length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def longest_vectors(points: DataFrame, count: int) -> DataFrame:
    """The ``count`` longest ``points`` of each dimension, ties by the smaller point: ``point``, ``size`` and ``length``."""
    longest = Window.partitionBy("size").orderBy(F.desc("length"), "point")
    measured = points.select("point", F.size("vector").alias("size"), length("vector").alias("length"))
    return measured.withColumn("n", F.row_number().over(longest)).where(F.col("n") <= count).drop("n")


def own_part(parts: str) -> Column:
    return F.pmod(F.xxhash64("point"), F.col(parts)).cast("int")


def each_part(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``count`` rows found with the largest inner product, for each row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by the smaller vec_id. A row is no candidate for itself.
    Rows whose vector is null, zero or holds null or non-finite components, or
    whose key is null, take no part; repeated rows count once. Equal vectors
    are searched once, and each keeps its ``count + 1`` smallest keys, which is
    all that any ranking can use. Vectors of other dimensions are not compared.
    A query gets fewer than ``count`` rows only if there are fewer candidates: the
    longest vectors, which all queries meet, are never fewer than a full ranking.
    """
    most = count + 1
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    copies = rows.select("vec_id", "vector").distinct().withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= most)
    points = stored(copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("copies"))
                    .withColumn("point", F.col("copies")[0]).withColumn("codes", nearest_codes("vector")))
    asked = rows.where("asks").select("vec_id", "vector")
    asking = points.join(asked, "vector", "left_semi")

    # Dimensions number the buckets of the longest vectors, below zero.
    everywhere, whole = (-F.size("vector")).cast("long").alias("bucket"), F.lit(0).cast("long")
    longest = stored(longest_vectors(points, max(LONGEST, most)))
    by_axes = points.select("point", "vector", F.explode("codes").alias("code")).select(
        "point", "vector", F.shiftright("code", AXIS_BITS).alias("bucket"), F.col("code").bitwiseAND((1 << AXIS_BITS) - 1).alias("axis"))
    by_length = points.join(longest, "point", "left_semi").select("point", "vector", everywhere, whole.alias("axis"))

    def rank(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(found):
            return pd.DataFrame({"query": [], "point": [], "score": []})
        found = found.sort_values(["axis", "point"], ignore_index=True)
        data, names = np.array(found["vector"].tolist(), np.float64), found["point"].to_numpy()
        asked = np.array(queries["asked_vector"].tolist(), np.float64)
        wanted = np.concatenate(queries["asked_axes"].tolist())
        who = np.repeat(np.arange(len(queries)), queries["asked_axes"].map(len))[np.argsort(wanted, kind="stable")]
        axes = np.unique(found["axis"])
        ends = [np.searchsorted(values, axes, side).tolist() for values in (found["axis"], np.sort(wanted)) for side in ("left", "right")]
        out = []
        for begin, end, first, last in zip(*ends, strict=True):
            for start in range(first, last, 256):
                some = who[start:min(start + 256, last)]
                scores, near = asked[some] @ data[begin:end].T, names[begin:end]
                if end - begin > most:
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                    scores, near = np.take_along_axis(scores, best, 1), near[best]
                out.append((np.repeat(some, scores.shape[1]), np.broadcast_to(near, scores.shape).ravel(), scores.ravel()))
        if not out:
            return pd.DataFrame({"query": [], "point": [], "score": []})
        at, point, score = (np.concatenate(parts) for parts in zip(*out, strict=True))
        order = np.lexsort((point, -score, at))
        kept = order[np.arange(len(order)) - np.searchsorted(at[order], at[order]) < most]
        return pd.DataFrame({"query": queries["query"].to_numpy()[at[kept]], "point": point[kept], "score": score[kept]})

    def best(scored: DataFrame) -> DataFrame:
        nearest = Window.partitionBy("query").orderBy(F.desc("score"), "point")
        scored = scored.groupBy("query", "point").agg(F.max("score").alias("score"))
        return scored.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= most).drop("n")

    def search(held: DataFrame, sought: DataFrame) -> DataFrame:
        # A row per bucket, of which each dimension has a fixed number.
        parts = stored(held.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
                       .join(sought.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("query_parts")), "bucket"))
        held = held.join(parts, "bucket").withColumn("part", own_part("parts")).withColumn("query_part", each_part("query_parts"))
        sought = sought.join(parts, "bucket").withColumn("query_part", own_part("query_parts")).withColumn("part", each_part("parts"))
        group = ["bucket", "part", "query_part"]
        asked_group = [F.col(name).alias(f"asked_{name}") for name in group]
        sought = sought.select(*asked_group, F.col("point").alias("query"), F.col("vector").alias("asked_vector"),
                               F.col("axes").alias("asked_axes"))
        return best(sought.groupBy(*[f"asked_{name}" for name in group]).cogroup(
            held.select(*group, "point", "vector", "axis").groupBy(*group)).applyInPandas(rank, "query long, point long, score double"))

    asking = asking.select("point", "vector")
    first = stored(search(by_axes.union(by_length), probed_buckets(asking.withColumn("cosine", F.lit(FIRST_COSINE)), FIRST_TABLES).union(
        asking.select("point", "vector", everywhere, F.array(whole)))))
    # What is still missing is no longer than the shortest of the longest vectors, and scores more than the last one found.
    shortest = longest.groupBy("size").agg(F.min("length").alias("shortest"))
    last = first.groupBy(F.col("query").alias("point")).agg(F.min("score").alias("last"))
    wider = asking.join(last, "point").withColumn("size", F.size("vector")).join(F.broadcast(shortest), "size").select(
        "point", "vector", (F.col("last") / length("vector") / F.col("shortest")).alias("cosine"))
    scored = best(first.union(search(by_axes, probed_buckets(wider))))
    ranked = scored.join(points.select("point", "copies"), "point").select("query", "score", F.explode("copies").alias("vec_id"))
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    lists = ranked.groupBy("query").agg(F.slice(order, 1, most).alias("found"))
    answers = asked.distinct().join(points.select("vector", "point"), "vector").join(lists, F.col("point") == F.col("query"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("vec_id")), 1, count)
    return answers.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("near.vec_id").alias("vec_id"),
        (-F.col("near.far")).alias("score"))
