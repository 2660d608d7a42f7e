"""Language identification by naive Bayes over hashed character n-grams.

A text's evidence for a language is the sum, over all its character pairs and
triples, of the log-probability of their hash in that language. The table of
log-probabilities has a row per language and a fixed number of columns, so it
is small enough to send to every task however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
# Texts the model is fitted on, per language; beyond this the counts hardly change.
FITTED_TEXTS_PER_LANGUAGE = 2_000
SMOOTHING = 0.5


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all pairs, those of all triples, and each text's first position in them."""
    padded = [f" {t.lower()} " for t in texts]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = chars * np.uint32(0x9E3779B1)
    pairs = np.concatenate([mixed[:-1] * np.uint32(31) + mixed[1:], mixed[-1:]])
    triples = np.concatenate([pairs[:-1] * np.uint32(0x85EBCA6B) + mixed[1:] * np.uint32(7), pairs[-1:]])
    triples[:-2] += mixed[2:]
    shift = np.uint32(32 - BUCKET_BITS)
    scramble = np.uint32(0xC2B2AE35)
    return (pairs * scramble) >> shift, (triples * scramble) >> shift, np.cumsum(lengths) - lengths


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of pair and triple buckets, a row per language, and of the languages."""

    languages: tuple[str, ...]
    pairs: np.ndarray
    triples: np.ndarray
    prior: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Posterior probability of each language (columns) for each text (rows)."""
        pairs, triples, begin = gram_buckets(texts)
        evidence = np.empty((len(texts), len(self.languages)))
        for column in range(len(self.languages)):
            each = self.pairs[column][pairs] + self.triples[column][triples]
            evidence[:, column] = np.add.reduceat(each, begin, dtype=np.float64) + self.prior[column]
        odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  most: int = FITTED_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the labelled rows of ``docs``, about ``most`` texts of each language.

    Rows without text or label teach nothing. Which texts are taken is decided
    by a hash of their key, so refits agree; keys only choose rows and are no
    evidence. Without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        empty = np.zeros((0, 1 << BUCKET_BITS), np.float32)
        return LanguageModel((), empty, empty, np.zeros(0))
    rate = F.create_map(*[F.lit(x) for lang_, n in counts.items() for x in (lang_, min(1.0, most / n))])
    chance = F.xxhash64(F.lit(5), "key", F.length("text")) / F.lit(2.0**64) + 0.5
    sample = labelled.where(chance < rate[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                pairs, triples, _ = gram_buckets(list(texts))
                total = found.setdefault(language, np.zeros((2, 1 << BUCKET_BITS), np.int64))
                total[0] += np.bincount(pairs, minlength=1 << BUCKET_BITS)
                total[1] += np.bincount(triples, minlength=1 << BUCKET_BITS)
        for language, total in found.items():
            order, bucket = total.nonzero()
            yield pd.DataFrame({"lang": language, "order": order, "bucket": bucket, "n": total[order, bucket]})

    sums = sample.mapInPandas(count, "lang string, order int, bucket int, n long")
    sums = sums.groupBy("lang", "order", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts))
    table = np.full((2, len(languages), 1 << BUCKET_BITS), SMOOTHING)
    row = {language: i for i, language in enumerate(languages)}
    table[sums["order"], sums["lang"].map(row), sums["bucket"]] += sums["n"]
    table = np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)
    prior = np.log([counts[language] / sum(counts.values()) for language in languages])
    return LanguageModel(languages, table[0], table[1], prior)


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (its probability, 0 to 1) for each whole text.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text when the model knows no language. Equal texts get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            out = pd.DataFrame({"lang": UNDETERMINED, "score": np.zeros(len(batch))})
            readable = [i for i, t in enumerate(batch) if t is not None and any(map(str.isalpha, t))]
            if readable and known.languages:
                scores = known.scores([batch.iloc[i] for i in readable])
                best = scores.argmax(axis=1)
                out.loc[readable, "lang"] = np.array(known.languages, object)[best]
                out.loc[readable, "score"] = scores.max(axis=1)
            yield out

    return predict(F.col(text))
