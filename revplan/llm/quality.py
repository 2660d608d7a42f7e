"""Quality of texts: random-indexing word vectors, pooled per document, under a small neural network.

A word's vector is the sum of random sparse signs of the words around it, over
all texts of the corpus, so words used alike point the same way. Words are
hashed to a fixed number of rows, which keeps the table as small as the model
however large the corpus is. A document is the mean of its words' vectors and
of the products of neighbouring ones, which are large where a text repeats
itself. A network with one hidden layer, fitted on a bounded sample of
labelled documents, turns that into a score; a temperature fitted on documents
kept aside makes scores agree with observed shares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 1 << 14
WIDTH = 24
# Words to either side that count as context.
REACH = 2
SIGNS = 2
WORDS_KEPT = 1_000_000
# Words whose vectors are looked up at once, also within one very long text.
CHUNK_WORDS = 1 << 16
# Labelled documents the network is fitted on; more hardly change it.
FITTED_DOCUMENTS = 20_000
HIDDEN = 24
ROUNDS = 400
FURTHEST = 4.0
# Letters and digits, or marks: "word!!" is two words.
WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+")


class WordRows:
    """Row of each word in the vector table, the same in every task."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def of(self, text: str) -> np.ndarray:
        words = WORDS.findall(text)
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % ROWS
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def context_signs() -> tuple[np.ndarray, np.ndarray]:
    """For each row the places of its few non-zero signs, and the signs."""
    random = np.random.default_rng(12)
    return random.integers(0, WIDTH, (SIGNS, ROWS)), random.choice([-1.0, 1.0], (SIGNS, ROWS))


def fit_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all words of all texts, a row for each hash, of length 1 or 0."""
    columns = [f"v{i}" for i in range(WIDTH)]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, (places, signs) = WordRows(), context_signs()
        total = np.zeros(ROWS * WIDTH)
        waiting: list[np.ndarray] = []
        # Texts are kept apart by more strange rows than the context reaches; those are cut off again.
        gap = np.full(REACH, -1)

        def add(words: np.ndarray) -> None:
            for step in range(1, REACH + 1):
                both = (words[:-step] >= 0) & (words[step:] >= 0)
                left, right = words[:-step][both], words[step:][both]
                for sign in range(SIGNS):
                    for word, other in ((left, right), (right, left)):
                        np.add.at(total, word * WIDTH + places[sign][other], signs[sign][other])

        held = 0
        for batch in batches:
            for text_ in batch["text"]:
                waiting += [rows.of(text_), gap]
                held += len(waiting[-2])
                if held >= CHUNK_WORDS:
                    add(np.concatenate(waiting))
                    waiting, held = [], 0
        if waiting:
            add(np.concatenate(waiting))
        table = total.reshape(ROWS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[used], columns=columns).assign(row=used)

    partial = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).mapInPandas(
        gather, ", ".join(f"{c} double" for c in columns) + ", row int")
    sums = partial.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    vectors[sums["row"]] = sums[columns]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a document's words, mean product of neighbours and its sum, and the logarithm of its length."""
    sums = np.zeros((2, WIDTH))
    for begin in range(0, len(words), CHUNK_WORDS):
        own = vectors[words[begin:begin + CHUNK_WORDS + 1]]
        sums[1] += np.einsum("ij,ij->j", own[:-1], own[1:])
        sums[0] += own[:CHUNK_WORDS].sum(axis=0)
    products = sums[1] / max(len(words) - 1, 1)
    return np.concatenate([sums[0] / max(len(words), 1), products, [products.sum(), np.log1p(len(words))]])


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the scale of pooled features, the two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return with_one(np.tanh(with_one(self.scaled(features)) @ self.first)) @ self.second

    def scaled(self, features: np.ndarray) -> np.ndarray:
        """Features in standard deviations, the odd ones no further out than the network has learned to judge."""
        return np.clip((features - self.centre) / self.spread, -FURTHEST, FURTHEST)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -60, 60)))


def with_one(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1))])


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of both layers by gradient descent with momentum estimates (Adam) on the log loss."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1] + 1, HIDDEN)), random.normal(0, HIDDEN ** -0.5, HIDDEN + 1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    inputs = with_one(inputs)
    for step in range(1, ROUNDS + 1):
        hidden = np.tanh(inputs @ layers[0])
        error = (1 / (1 + np.exp(-np.clip(with_one(hidden) @ layers[1], -60, 60))) - labels) / len(labels)
        slopes = [inputs.T @ (np.outer(error, layers[1][:-1]) * (1 - hidden**2)), with_one(hidden).T @ error]
        for at, slope in enumerate(slopes):
            slope = slope + 1e-4 * layers[at]
            mean[at] += 0.1 * (slope - mean[at])
            square[at] += 0.001 * (slope**2 - square[at])
            layers[at] -= 0.03 * (mean[at] / (1 - 0.9**step)) / (np.sqrt(square[at] / (1 - 0.999**step)) + 1e-8)
    return layers[0], layers[1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of logits with the least log loss, on a fine grid."""
    grid = np.exp(np.linspace(-1.5, 2.5, 81))
    loss = [np.mean(np.logaddexp(0, -np.where(labels == 1, logits, -logits) / t)) for t in grid]
    return float(grid[int(np.argmin(loss))])


def features_of(docs: DataFrame, vectors: np.ndarray, text: str = "text") -> Column:
    """Pooled features of each whole text; a null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def pool(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = WordRows()
        for batch in batches:
            yield pd.Series([pooled(rows.of(t or ""), shared.value) for t in batch])

    return pool(F.col(text))


def fit_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
                most: int = FITTED_DOCUMENTS) -> QualityModel:
    """Fit word vectors on all of ``docs`` and the network on about ``most`` rows of ``labelled``.

    ``labelled`` has the columns named by ``text``, ``label`` (0 or 1; others
    teach nothing) and ``key``, whose hash decides which rows are taken and
    which fifth of them sets the temperature. Without both labels in the
    sample every document gets the share of 1 among the labelled ones, or 0.5.
    """
    vectors = fit_word_vectors(docs, text)
    known = labelled.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    chance = F.xxhash64(F.lit(3), "key", F.length("text")) / F.lit(2.0**64) + 0.5
    sample = known.where(chance < min(1.0, most / max(known.count(), 1)))
    found = sample.select("label", F.xxhash64(F.lit(4), "key", "text").alias("draw"), features_of(known, vectors).alias("features")).toPandas()
    found = found.sort_values(["draw", "label"])
    labels, size = found["label"].to_numpy(float), 2 * WIDTH + 2
    inputs = np.stack(found["features"]) if len(found) else np.zeros((0, size))
    if len(set(labels)) < 2:
        share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
        second = np.append(np.zeros(HIDDEN), np.log(share / (1 - share)))
        return QualityModel(vectors, np.zeros(size), np.ones(size), np.zeros((size + 1, HIDDEN)), second, 1.0)
    centre, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    kept = np.arange(len(labels)) % 5 > 0
    model = QualityModel(vectors, centre, spread, np.zeros((size + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0)
    first, second = fit_network(model.scaled(inputs[kept]), labels[kept])
    model = replace(model, first=first, second=second)
    return replace(model, temperature=fit_temperature(model.logits(inputs[~kept]), labels[~kept]))


def quality_of(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability (0 to 1) that a whole text is of good quality; null and empty texts get one too, equal texts the same."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, rows = QualityModel(**shared.value), WordRows()
        for batch in batches:
            features = [pooled(rows.of(t or ""), known.vectors) for t in batch]
            yield pd.Series(known.scores(np.stack(features)) if features else [], dtype=float)

    return score(F.col(text))
