"""Corpus jobs over a folder of raw tables.

Each function takes the session and the folder that holds ``documents``,
``embeddings`` and ``pages``, runs one operator over the whole table with the
settings used in production, and returns its result as keys and digests.
"""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.alignment import align_tokenizers
from revplan.llm.edit_embedding import continued_fingerprints, cut_fingerprints, likeness, near_copy
from revplan.llm.language_id import fit_languages, language_of
from revplan.llm.manifest import digest, fold, manifest, proof_digest
from revplan.llm.mixing import mix_sources
from revplan.llm.neighbours import nearest_vectors
from revplan.llm.packing import pack_documents
from revplan.llm.quality import fit_quality, quality_of
from revplan.llm.repeats import without_repeats
from revplan.llm.session import prepare
from revplan.llm.simhash import simhash_classes
from revplan.llm.successors import ranges_with_guests
from revplan.llm.token_counts import count_tokens, fit_unigram, sentencepiece_pieces
from revplan.llm.url_rules import UrlRule, judge_urls

URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]
HELD_OUT_OF_FOUR = 2
GOOD_QUALITY = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each, and how alike they are.

    The edit replaces the last third of a text with the beginning of the next
    document's in falling order of doc_id; the last is followed by the first.
    ``edited_is_copy`` and ``next_is_copy`` say whether banding finds the pair
    and its likeness confirms it.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            texts, pairs = [text or "" for text in batch["text"]], []
            prints, steps = cut_fingerprints(texts, [len(text) - len(text) // 3 for text in texts])
            for guest, key, text, own, cut in zip(batch["guest"], batch["key"], texts, prints, steps.T, strict=True):
                if before is not None:
                    pairs.append((*before, text, own))
                before = None if guest else (key, text, own, cut)
            endings = [text[:len(old) // 3] for _, old, _, _, text, _ in pairs]
            edits = [old[:len(old) - len(old) // 3] + ending for (_, old, *_), ending in zip(pairs, endings, strict=True)]
            # An edited text begins like the old one, so its walks go on from there.
            cuts = np.array([cut for _, _, _, cut, _, _ in pairs], np.int64).reshape(len(pairs), -1).T
            edit_prints = continued_fingerprints([own for _, _, own, *_ in pairs], cuts, endings) if pairs else []
            out = [(None if name == -(1 << 63) else name, len(old),
                    hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), old_print, new_print,
                    likeness(old_print, new_print), likeness(old_print, own),
                    near_copy(old_print, new_print), near_copy(old_print, own))
                   for (name, old, old_print, _, _, own), edited, new_print in zip(pairs, edits, edit_prints, strict=True)]
            found = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next", "edited_is_copy", "next_is_copy"])
            yield found.astype({"doc_id": "Int64"})

    return ranges_with_guests(table(spark, root, "documents")).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, edited_is_copy boolean, next_is_copy boolean")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    return mix_sources(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document, with piece probabilities fitted to all of them."""
    docs = table(spark, root, "documents")
    vocabulary, _ = fit_unigram(docs, sentencepiece_pieces(tokenizer_file("piece_bpe_32k.model")))
    return count_tokens(docs, vocabulary)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule that fits each page's address best, and its verdict."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the class of near duplicates it belongs to."""
    return simhash_classes(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model fitted on three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_OF_FOUR
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document after taking out strings that occur more than once."""
    return without_repeats(table(spark, root, "documents").select("doc_id", "text")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether the document still leads to the root.

    One document in five is checked after its text was put in lower case, which
    must show unless the text had no capital letter.
    """
    docs = table(spark, root, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = digest(*fields, F.col("text"))
    rows = docs.select("source", F.col("doc_id").alias("key"), leaf.alias("leaf"), F.when(tampered, digest(*fields, lowered)).alias("seen"))
    proofs = manifest(rows).withColumn("folded_root", fold(F.coalesce("seen", "leaf"), F.col("siblings")))
    return proofs.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    return align_tokenizers(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model fitted on four fifths of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))
