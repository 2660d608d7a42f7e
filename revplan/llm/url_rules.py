"""URL rules judged by a bit-parallel wildcard automaton.

Each rule is a glob over the canonical address ``host + path``. All globs are
packed into the bits of a few 64-bit words: bit ``i`` of a glob says that its
first ``i`` literal bytes have been read, a literal moves its bit one place
on, and a wildcard lets its bit stay. One pass over the address, for a whole
batch of addresses at once, therefore runs every glob together, and the work
per byte grows with the number of words rather than of rules.

``*`` stands for any bytes but ``/`` and ``**`` for any bytes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_RULE_VERDICT = "allow"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


class GlobAutomaton:
    """Shift-And masks of anchored globs, simulated over batches of byte strings."""

    def __init__(self, globs: list[str]):
        moves, stays = [], []  # per state: the byte that moves it on; the wildcard that holds it
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(moves))
            moves.append(None)
            stays.append("")
            rest = glob.encode()
            while rest:
                if rest.startswith(b"*"):
                    width = 2 if rest.startswith(b"**") else 1
                    stays[-1] = max(stays[-1], "*" * width)
                else:
                    width = 1
                    moves[-1] = rest[0]
                    moves.append(None)
                    stays.append("")
                rest = rest[width:]
            self.last.append(len(moves) - 1)
        words = len(moves) // 64 + 1
        self.start = np.zeros(words, np.uint64)
        self.advance = np.zeros((256, words), np.uint64)
        self.hold = np.zeros((256, words), np.uint64)
        for state, (byte, wildcard) in enumerate(zip(moves, stays, strict=True)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is not None:
                self.advance[byte, word] |= bit
            if wildcard:
                self.hold[:, word] |= bit
            if wildcard == "*":
                self.hold[ord("/"), word] &= ~bit
        for state in self.first:
            self.start[state // 64] |= np.uint64(1 << state % 64)

    def run(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per glob: whether the glob fits the whole text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order] if len(texts) else lengths
        # Longest first, so the texts still being read are always the first rows.
        reading = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(texts), 1))
        for at, live in enumerate(reading):
            byte = data[begin[:live] + at]
            now = state[:live]
            moved = now & self.advance[byte]
            carried = moved >> np.uint64(63)
            state[:live] = (moved << np.uint64(1)) | (now & self.hold[byte])
            state[:live, 1:] |= carried[:, :-1]
        fits = np.empty((len(texts), len(self.last)), bool)
        for column, bit in enumerate(self.last):
            fits[order, column] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return fits


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, the longest ``rule`` that fits and its ``verdict``.

    Null addresses and those without ``://`` have an empty host and path, which
    no rule fits. Without a fitting rule, ``rule`` is null and the verdict is
    ``allow``. Of rules of one length the first given wins. Rows are judged
    one by one, so repeated rows and null keys come out as they came in, and
    other columns are left out.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([glob for rule in ranked for glob in rule.globs()])

    @F.pandas_udf("int")
    def first_fit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for address in batches:
            fits = automaton.run([a.encode() for a in address])
            by_rule = fits.reshape(len(address), -1, 2).any(axis=2)
            found = np.column_stack([by_rule, np.ones(len(address), bool)]).argmax(axis=1)
            yield pd.Series(found.astype(np.int32))

    names = F.array(*[F.lit(r.name) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit(NO_RULE_VERDICT))
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", first_fit(F.concat("host", "path")))
    return judged.select(key, "host", "path", names[F.col("fit")].alias("rule"), verdicts[F.col("fit")].alias("verdict"))
