"""Document fingerprints by randomised edit embedding.

A walk reads a text from left to right and writes the current character at
every step; a random bit, shared by all texts and chosen by the step and the
character, says whether to move on to the next one. Where two texts differ by
an insertion or deletion, their walks soon fall into step again, so a small
edit distance between texts becomes a small Hamming distance between walks.
Some pairs of walks stay apart for long after an edit. So each text has
``WALKS`` walks with random bits of their own, and the pair most alike counts.

The fingerprint samples every walk at places all texts share: every one of the
first ``SAMPLES`` steps, then as many from each doubling of the length. It is a
string of hexadecimal digits for each walk, joined by dots, with one digit for
each place, so it grows with the logarithm of the text and covers all of it. Comparing two fingerprints weighs
each place by the steps it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revplan.llm.components import connected_components
from revplan.llm.session import stored
from revplan.llm.simhash import whole_groups

WALKS = 4
SAMPLES = 64
SEED = 23
# The shared random bits repeat after so many steps, and characters share them by code point modulo CLASSES.
PERIOD = 4_096
CLASSES = 256
BANDS = 12
DIGITS_PER_BAND = 6
END_STEP = 16
LIKENESS = 0.8
# Most fingerprints of one band compared in one go; larger bands are cut into parts, and every two parts meet.
PART_ROWS = 2_048
# Characters walked at once, and the fewest texts for which walking side by side is faster than one by one.
CHARS_AT_ONCE = 2_000_000
SIDE_BY_SIDE = 24


# Shared random choices, drawn once in each process.
drawn: dict[object, list | np.ndarray] = {}


def walk_steps() -> np.ndarray:
    """For each walk, character class and step, how many steps the walk stays on the character."""
    if "steps" not in drawn:
        moves = np.random.default_rng(SEED).integers(0, 2, (WALKS, CLASSES, PERIOD)).astype(bool)
        moves[:, :, -1] = True
        steps = np.zeros((WALKS, CLASSES, PERIOD), np.uint8)
        for at in range(PERIOD - 1, -1, -1):
            steps[:, :, at] = np.where(moves[:, :, at], 1, 1 + steps[:, :, (at + 1) % PERIOD])
        drawn["steps"] = steps
        drawn["rows"] = [[row.tobytes() for row in walk] for walk in steps]
    return drawn["steps"]


def walk_ends(texts: list[np.ndarray], begins: np.ndarray) -> list[np.ndarray]:
    """For texts in falling order of length: the step at which each walk leaves each character.

    ``begins`` has the step at which each walk (rows) enters each text (columns).
    """
    steps, last = walk_steps().ravel(), PERIOD - 1
    lengths = np.array([len(chars) for chars in texts])
    starts = np.cumsum(lengths) - lengths
    classes = (np.concatenate(texts) % CLASSES).astype(np.int64)
    walks = np.arange(WALKS)[:, None] * (CLASSES * PERIOD)
    left = np.zeros((WALKS, len(classes)), np.int32)
    at = begins.astype(np.int64)
    together = int(lengths[SIDE_BY_SIDE - 1]) if len(texts) >= SIDE_BY_SIDE else 0
    still = np.searchsorted(-lengths, -np.arange(together), side="left")
    for step, count in enumerate(still.tolist()):
        here = starts[:count] + step
        at = at[:, :count]
        at = at + steps[walks + classes[here] * PERIOD + (at & last)]
        left[:, here] = at
    for text in range(int((lengths > together).sum())):
        rest = slice(starts[text] + together, starts[text] + lengths[text])
        codes = classes[rest].tolist()
        for walk, rows in enumerate(drawn["rows"]):
            now, ends = int(left[walk, rest.start - 1] if together else begins[walk, text]), []
            for row in map(rows.__getitem__, codes):
                now += row[now & last]
                ends.append(now)
            left[walk, rest] = ends
    return [left[:, start:start + length] for start, length in zip(starts, lengths, strict=True)]


def sampled_places(octave: int) -> np.ndarray:
    """Places sampled from steps ``SAMPLES * 2**octave`` up to twice that."""
    if octave not in drawn:
        start, width = SAMPLES << octave, 1 << octave
        inside = np.random.default_rng([SEED, octave]).integers(0, width, SAMPLES)
        drawn[octave] = start + np.arange(SAMPLES) * width + inside
    return drawn[octave]


def walk_print(chars: np.ndarray, left: np.ndarray, begin: int = 0, known: str = "") -> str:
    """Digits of one walk, from the steps at which it leaves each character.

    A walk that enters ``chars`` at step ``begin`` has read another text before, whose digits are ``known``.
    """
    end = int(left[-1]) if len(left) else begin
    octaves = max(0, (end - 1) // SAMPLES).bit_length()
    if ("places", octaves) not in drawn:
        drawn["places", octaves] = np.concatenate([np.arange(SAMPLES), *map(sampled_places, range(octaves))])
    places = drawn["places", octaves]
    before, all_ = np.searchsorted(places, [begin, end]).tolist()
    places = places[before:all_]
    read = chars[np.searchsorted(left, places.astype(left.dtype), side="right")]
    digits = (read * np.uint32(0x9E3779B1) + places.astype(np.uint32) * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(28)
    return known[:before] + (digits.astype(np.uint8) + np.where(digits < 10, 48, 87).astype(np.uint8)).tobytes().decode()


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def walked(chars: list[np.ndarray], begins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Number and :func:`walk_ends` of each text that isn't empty, in batches of bounded size."""
    order = sorted((i for i, text in enumerate(chars) if len(text)), key=lambda i: -len(chars[i]))
    start = 0
    while start < len(order):
        end, size = start + 1, len(chars[order[start]])
        while end < len(order) and size + len(chars[order[end]]) <= CHARS_AT_ONCE:
            size += len(chars[order[end]])
            end += 1
        some, start = order[start:end], end
        yield from zip(some, walk_ends([chars[i] for i in some], begins[:, some]), strict=True)


def cut_fingerprints(texts: list[str | None], cuts: list[int]) -> tuple[list[str], np.ndarray]:
    """Fingerprints of whole texts, and the step at which each walk (rows) has read the first ``cuts`` characters of each."""
    chars = [code_points(text) for text in texts]
    out, steps = [""] * len(texts), np.zeros((WALKS, len(texts)), np.int64)
    for i, left in walked(chars, steps):
        out[i] = ".".join([walk_print(chars[i], walk) for walk in left])
        if cuts[i]:
            steps[:, i] = left[:, cuts[i] - 1]
    return out, steps


def continued_fingerprints(prints: list[str], steps: np.ndarray, endings: list[str]) -> list[str]:
    """Fingerprints of texts whose first part has been walked before, in :func:`cut_fingerprints`, and now ends otherwise."""
    chars, out = [code_points(text) for text in endings], list(prints)
    still = np.zeros((WALKS, 0), np.int32)
    for i, left in chain(walked(chars, steps), [(i, still) for i, ending in enumerate(chars) if not len(ending)]):
        known = prints[i].split(".") if prints[i] else [""] * WALKS
        out[i] = ".".join([walk_print(chars[i], *walk) for walk in zip(left, steps[:, i].tolist(), known, strict=True)]).strip(".")
    return out


def edit_fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprints of whole texts; null and empty texts give an empty string."""
    return cut_fingerprints(texts, [0] * len(texts))[0]


def edit_fingerprint(text: str | None) -> str:
    """Fingerprint of one text."""
    return edit_fingerprints([text])[0]


def place_weights(place: np.ndarray) -> np.ndarray:
    """Steps of the walk that each place of a fingerprint stands for."""
    return np.where(place < SAMPLES, 1.0, np.exp2(place // SAMPLES - 1))


def walk_likeness(one: str, two: str) -> float:
    """Share of the longer walk on which two walks agree, 0 to 1; chance agreement is taken off."""
    if one == two:
        return 1.0
    short, long = sorted((one, two), key=len)
    if not short:
        return 0.0
    weight = place_weights(np.arange(len(long)))
    same = np.frombuffer(short.encode(), np.uint8) == np.frombuffer(long[:len(short)].encode(), np.uint8)
    agree = float(weight[:len(short)] @ same / weight.sum())
    return max(0.0, (agree - 1 / 16) / (1 - 1 / 16))


def likeness(one: str, two: str) -> float:
    """Likeness of two fingerprints, 0 to 1: that of the walks most alike."""
    return max(map(walk_likeness, one.split("."), two.split(".")), default=0.0) if one and two else float(one == two)


def fingerprints(text: str) -> Column:
    """Fingerprint of a text column."""

    @F.pandas_udf("string")
    def embedded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(edit_fingerprints(batch.tolist()), index=batch.index, dtype=object)

    return embedded(F.col(text))


def band_keys(fingerprint: str) -> list[str]:
    """Bands of one walk: digits sampled from the whole walk, each place in proportion to the steps it stands for.

    Places are drawn up to an end that texts of nearly one length share: the
    last multiple of ``END_STEP`` places that the walk fills, and two before.
    """
    last = len(fingerprint) // END_STEP
    keys = []
    for end in sorted({max(0, last - back) * END_STEP for back in range(3)}):
        known = fingerprint if end else fingerprint.ljust(END_STEP, "-")
        keys += [f"{end}.{band}." + "".join([known[i] for i in chosen]) for band, chosen in enumerate(band_places(end))]
    return keys


def band_places(end: int) -> list[list[int]]:
    if ("bands", end) not in drawn:
        weight = place_weights(np.arange(end or END_STEP))
        chosen = np.random.default_rng([SEED, 7, end]).choice(len(weight), (BANDS, DIGITS_PER_BAND), p=weight / weight.sum())
        drawn["bands", end] = chosen.tolist()
    return drawn["bands", end]


def near_copy(one: str, two: str, least: float = LIKENESS) -> bool:
    """Whether two fingerprints have a walk that shares a band and, so found, is alike enough."""
    return one == two or any(walk_likeness(a, b) >= least and not set(band_keys(a)).isdisjoint(band_keys(b))
                             for a, b in zip(one.split("."), two.split("."), strict=False))


def close_links(prints: list[str], names: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected by a likeness of ``least``, each to the smallest name of its class.

    A class is searched from one member to the next, and whoever has been
    found is not compared again, so a crowd of near copies takes few rounds.
    """
    lengths = np.fromiter(map(len, prints), np.int64, len(prints))
    digits = np.zeros((len(prints), lengths.max(initial=0)), np.uint8)
    for row, text in enumerate(prints):
        digits[row, :len(text)] = np.frombuffer(text.encode(), np.uint8)
    weight = place_weights(np.arange(digits.shape[1]))
    total = np.concatenate([[0.0], np.cumsum(weight)])
    unseen, lowest = np.arange(len(prints)), names.copy()
    while len(unseen):
        members, unseen = [unseen[0]], unseen[1:]
        for member in members:
            length = lengths[member]
            agree = (digits[unseen, :length] == digits[member, :length]) @ weight[:length]
            near = (agree / total[np.maximum(lengths[unseen], length)] - 1 / 16) / (1 - 1 / 16) >= least
            members.extend(unseen[near])
            unseen = unseen[~near]
        lowest[members] = names[members].min()
    linked = lowest != names
    return names[linked], lowest[linked]


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = LIKENESS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest doc_id of its near copies) of every row.

    Equal fingerprints are compared once. In every band of each walk the walks that
    share its digits are joined to classes where they are alike enough, and
    classes that meet in any band become one. Null and empty texts have
    an empty fingerprint and form one class. Rows with a null key take the
    class of their fingerprint, null if no row with a key has it.
    """
    prints = stored(docs.select(F.col(key).alias("doc_id"), fingerprints(text).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("name"))

    @F.pandas_udf("array<string>")
    def bands(values: pd.Series) -> pd.Series:
        return values.map(band_keys)

    group = ["band", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, group):
            found = [close_links(one["fingerprint"].tolist(), one["name"].to_numpy(), least) for _, one in rows.groupby(group)]
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    walks = distinct.where("name is not null and fingerprint <> ''").select(
        "name", F.posexplode(F.split("fingerprint", "[.]")).alias("walk", "fingerprint"))
    keyed = stored(walks.select("name", "walk", "fingerprint", F.explode(bands("fingerprint")).alias("band")).select(
        "name", "fingerprint", F.concat_ws(".", "walk", "band").alias("band")))
    shared = stored(keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    met = keyed.join(shared, "band").withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = met.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "name",
                     "fingerprint").repartition(*group).sortWithinPartitions(*group)
    classes = distinct.join(connected_components(met.mapInPandas(compare, "a long, b long")), F.col("name") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
