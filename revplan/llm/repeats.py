"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``width`` bytes is known by an anchor: the one of its 16-byte
substrings whose hash is smallest. Equal strings have equal anchors at equal
places, so only strings with a shared anchor need comparing. Consecutive
strings of a text mostly have the same anchor; such a run is handled as one
row, about one for every ninety bytes.

Runs of one anchor whose whole stretch of text is equal repeat each other. The
other stretches, where a repeated passage begins, ends or was edited, are
brought together by anchor, one of each kind, and their strings are sorted to
find those that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.llm.session import stored
from revplan.llm.simhash import whole_groups

REPEATED_BYTES = 200
ANCHOR_BYTES = 16
# Most different stretches of one anchor in a part; a task compares two parts.
PART_ROWS = 20_000
PLACE_BITS = np.uint64(28)
ODD = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def anchored_runs(data: bytes, width: int = REPEATED_BYTES, most: int = 1 << int(PLACE_BITS)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of strings with one anchor, and the anchor's hash.

    Texts of more than ``most`` bytes are taken in sections that share no
    string; a run that crosses two sections is cut there.
    """
    if len(data) > most:
        step = most - width + 1
        parts = [(begin, anchored_runs(data[begin:begin + most], width, most)) for begin in range(0, len(data), step)]
        return tuple(np.concatenate([found[i] + begin if i < 2 else found[i] for begin, found in parts]) for i in range(3))
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64)
    eight = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,)).copy()
    hashes = eight[:-8] * ODD[0] + eight[8:] * ODD[1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= ODD[2]
    hashes ^= hashes >> np.uint64(32)
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    reach, seen = width - ANCHOR_BYTES + 1, 1
    while seen < reach:
        step = min(seen, reach - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    edges = np.flatnonzero(place[1:] != place[:-1])
    first = np.concatenate([[0], edges + 1])
    return first, np.append(edges, len(place) - 1), hashes[place[first]]


def repeated_strings(stretches: list[bytes], groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeated parts of stretches, compared within their groups.

    Returns the stretch's number, and where in it the part begins and ends.
    """
    lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
    begin = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(begin, lengths)
    powers = np.full(lengths.max(initial=0) + 1, ODD[0])
    powers[0] = 1
    powers = np.cumprod(powers)
    letters = np.random.default_rng(29).integers(0, 1 << 64, 256, np.uint64)
    sums = np.zeros(len(inside) + 1, np.uint64)
    np.cumsum(letters[np.frombuffer(b"".join(stretches), np.uint8)] * powers[inside], out=sums[1:])
    starts = np.flatnonzero(inside + width <= np.repeat(lengths, lengths))
    owner = np.repeat(np.arange(len(stretches)), lengths)[starts]
    # Multiplying up to one common power makes equal strings equal wherever they begin.
    strings = (sums[starts + width] - sums[starts]) * powers[lengths.max(initial=0) - inside[starts]]
    _, kind, count = np.unique((strings ^ (strings >> np.uint64(31))) * ODD[1] + groups[owner] * ODD[2],
                               return_inverse=True, return_counts=True)
    again = count[kind] > 1
    starts, owner = starts[again], owner[again]
    if not len(starts):
        return owner, starts, starts
    new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(new[1:], len(starts)) - 1
    return owner[new], inside[starts[new]], inside[starts[last]] + width


def repeated_parts(rows: DataFrame, text: str, width: int) -> DataFrame:
    """``row`` and ``parts``, begin and end of each repeated part of its text; parts may overlap.

    ``rows`` has a ``row`` number and the document as ``doc``. Documents are
    passed on whole where their texts are cut, so that Spark sends them over
    the network once for this and for the removal.
    """

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, data in zip(batch["row"], batch["text"], strict=True):
                data = (data or "").encode("utf-8", "surrogatepass")
                first, last, anchor = anchored_runs(data, width)
                spans = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + width).tolist())]
                out.append((np.full(len(first), name), first, last, anchor, np.array(spans, np.uint64)))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)]
            yield pd.DataFrame({"row": columns[0], "first": columns[1].astype(np.int32), "last": columns[2].astype(np.int32),
                                "anchor": columns[3].view(np.int64), "span": columns[4].view(np.int64)})

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, wanted in zip(batch["doc"], batch["wanted"], strict=True):
                data = doc[text].encode("utf-8", "surrogatepass")
                out += [(w["anchor"], w["span"], w["parts"], data[w["first"]:w["last"] + width]) for w in wanted]
            yield pd.DataFrame(out, columns=["anchor", "span", "parts", "stretch"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["anchor", "low", "high"]):
            group = rows["anchor"].to_numpy().view(np.uint64) + rows["low"].to_numpy().astype(np.uint64) * ODD[0] \
                + rows["high"].to_numpy().astype(np.uint64) * ODD[1]
            owner, begin, end = repeated_strings(rows["stretch"].tolist(), group, width)
            yield pd.DataFrame({"anchor": rows["anchor"].to_numpy()[owner], "span": rows["span"].to_numpy()[owner],
                                "begin": begin.astype(np.int32), "end": end.astype(np.int32)})

    runs = rows.select("row", F.col(f"doc.{text}").alias("text")).mapInPandas(find_runs, "row long, first int, last int, anchor long, span long")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    # Stored, so that the join below can deal one anchor's runs to several tasks.
    anchors = stored(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied")))
    hits = stored(runs.join(anchors, "anchor"))

    varied = hits.where("varied")
    spans = stored(varied.groupBy("anchor", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")))
    crowded = stored(spans.groupBy("anchor").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1"))
    wanted = spans.join(crowded, "anchor", "left").groupBy(F.col("one.row").alias("row")).agg(F.collect_list(
        F.struct("anchor", "span", "one.first", "one.last", F.coalesce("parts", F.lit(1)).alias("parts"))).alias("wanted"))
    stretches = rows.join(wanted, "row").dropDuplicates(["row"]).select("doc", "wanted").mapInPandas(
        cut_out, "anchor long, span long, parts int, stretch binary")
    stretches = stretches.withColumn("own", F.pmod("span", "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = ["anchor", "low", "high"]
    compared = stretches.select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                                "span", "stretch").repartition(*group).sortWithinPartitions(*group)
    single = compared.mapInPandas(compare, "anchor long, span long, begin int, end int")
    found = single.unionByName(spans.where("n > 1").select(
        "anchor", "span", F.lit(0).alias("begin"), (F.col("one.last") - F.col("one.first") + width).alias("end")))

    partly = varied.join(found, ["anchor", "span"]).select("row", (F.col("first") + F.col("begin")).alias("begin"),
                                                           (F.col("first") + F.col("end")).alias("end"))
    wholly = hits.where("not varied").select("row", F.col("first").alias("begin"), (F.col("last") + width).alias("end"))
    return partly.union(wholly).groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("parts"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = REPEATED_BYTES) -> DataFrame:
    """Texts without the bytes that lie in any string of ``width`` bytes found more than once in ``docs``.

    Every occurrence is removed, the first one too. Strings are judged on the
    input, within one text or across texts, never across the end of a text.
    Returns, for each row of ``docs``, the row as ``doc``, what is left of its
    UTF-8 text as ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed stretches without gaps). Null texts count as empty; texts shorter
    than ``width`` stay whole; repeated rows remove each other.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        for docs_, parts in batches:
            out = []
            for data, repeated in zip(docs_[text], parts, strict=True):
                data = np.frombuffer((data or "").encode("utf-8", "surrogatepass"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if repeated is not None and len(repeated):
                    edges = np.array([(part["begin"], part["end"]) for part in repeated])
                    np.add.at(depth, edges[:, 0], 1)
                    np.add.at(depth, edges[:, 1], -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                out.append((data[~gone].tobytes(), len(data), np.count_nonzero(gone), spans))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(key, text).alias("row"))
    joined = rows.join(repeated_parts(rows, text, width), "row", "left")
    return joined.select("doc", cut("doc", "parts").alias("cut")).select("doc", "cut.*")


def clean_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = REPEATED_BYTES) -> DataFrame:
    """``docs`` with the repeated strings taken out of their texts, and ``n_chars`` brought up to date.

    A cut may fall inside a character that two strings share in part; what is
    left of such a character is dropped. Null texts stay null.
    """

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode("utf-8", "ignore"))

    cut = without_repeats(docs, key, text, width)
    cut = cut.withColumn("left", F.when(F.col("n_removed") > 0, decoded("kept")).otherwise(F.col(f"doc.{text}")))
    doc = F.col("doc").withField(text, F.col("left"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(F.col("n_removed") > 0, F.length("left")).otherwise(F.col("doc.n_chars")).cast("long"))
    return cut.select(doc.alias("doc")).select("doc.*")
