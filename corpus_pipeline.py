"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents kept so far and the folder of raw
tables. :func:`run` stores every stage's result and reads it back for the next,
so a stage never repeats the work before it and a lost executor costs only its
own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.language_id import UNDETERMINED, fit_languages, language_of
from revplan.llm.mixing import mixed_documents
from revplan.llm.packing import pack_documents
from revplan.llm.queries import tokenizer_file
from revplan.llm.repeats import clean_documents
from revplan.llm.session import prepare
from revplan.llm.simhash import one_of_each_class
from revplan.sinks.tables import shared_root


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are in some language, with ``lang`` set to the one the model tells.

    Texts that are null or have no letter are in none and go. Without any
    labelled document there is nothing to tell languages by: all others stay
    as they are. Repeated rows stay repeated.
    """
    prepare(spark)
    found = docs.select(F.struct("*").alias("doc"), language_of(docs, fit_languages(docs)).alias("found"))
    told = F.when(F.col("found.lang") != UNDETERMINED, F.col("found.lang"))
    spoken = found.where(F.col("doc.text").rlike(r"\p{L}"))
    return spoken.select(F.col("doc").withField("lang", F.coalesce(told, "doc.lang")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Null and empty texts are equal to each other.
    """
    prepare(spark)
    return one_of_each_class(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without long strings that occur more than once; every document stays, null texts stay null."""
    prepare(spark)
    return clean_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks; null is a source of its own."""
    prepare(spark)
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in training sequences; null texts have an end token only."""
    prepare(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", remove_repeated_strings),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; stage results stay in the shared folder."""
    folder = f"{shared_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
