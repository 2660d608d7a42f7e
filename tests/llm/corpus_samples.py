"""Small documents for the corpus tests, made up here, with the oddities of real corpora."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Columns beyond the five of a document carry names that the operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "`row` string, doc string, `key` long, place string, fingerprint string, name string, size int")

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards quietly judge the boxing match "

ODD_TEXTS = [
    None, "", " \t\n", "one", "one", "two words", " ", "ÄÖ ß ǅ 東京 \U0001f600", "\x00 zero \x1f byte",
    SENTENCE * 3, SENTENCE * 3, SENTENCE.upper() * 3, SENTENCE * 3 + "end", "a" * 700, "word " * 30_000, "x" * 200_000,
]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None,
              sources: list[str | None] | None = None, langs: list[str | None] | None = None) -> DataFrame:
    ids = ids or list(range(1, len(texts) + 1))
    sources = sources or [None] * len(texts)
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, s, None if t is None else len(t), "r", "d", 7, "p", "f", "n", 3)
            for i, t, s, lang in zip(ids, texts, sources, langs, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, one row delivered twice and one without a key."""
    texts = [*ODD_TEXTS, "one", "two words"]
    ids = [*range(1, len(ODD_TEXTS) + 1), 4, None]
    sources = [("a", "b", None)[i % 3] for i in range(len(texts))]
    return documents(spark, texts, ids, sources, ["en" if i % 2 else None for i in range(len(texts))])


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def text_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None
