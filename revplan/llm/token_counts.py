"""Token counts of texts under a unigram vocabulary.

A word is cut into the pieces with the highest total log-probability. The best
score of a prefix doesn't depend on what follows, so distinct words are put in
a trie and each prefix is scored once for all words that share it; the node
where a word ends holds its token count. The trie is walked in sorted order,
which needs only the nodes from the root to the current word in memory.

The probabilities are fitted to the corpus: in each round all its distinct
words are cut with the pieces' present probabilities, and the new ones are the
pieces' shares in those cuts. The likelihood of the corpus can only rise.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.llm.session import stored

WORD_START = "▁"
# Log-probability of each byte of a character that no piece covers.
BYTE_SCORE = -20.0
ROUNDS = 2
# Distinct words counted in a task before they are handed on.
WORDS_COUNTED = 500_000


def sentencepiece_pieces(model_file: str) -> list[str]:
    """Pieces of a SentencePiece model by falling score, without its control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    return [model.id_to_piece(i) for i in sorted(ids, key=model.get_score, reverse=True)]


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log-probability of each piece and the length of the longest piece."""

    scores: dict[str, float]
    longest: int

    @classmethod
    def from_pieces(cls, pieces: Iterable[str]) -> UnigramVocabulary:
        """Pieces by falling frequency, given probabilities by Zipf's law (in proportion to 1 / rank)."""
        ranked = list(dict.fromkeys(pieces))
        total = math.log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
        return cls({piece: -math.log(rank) - total for rank, piece in enumerate(ranked, 1)}, max(map(len, ranked)))

    @classmethod
    def from_counts(cls, counts: dict[str, float]) -> UnigramVocabulary:
        """Pieces with the probabilities that their counts stand for."""
        total = math.log(sum(counts.values()))
        return cls({piece: math.log(n) - total for piece, n in counts.items()}, max(map(len, counts)))

    def best_cuts(self, words: Iterable[str]) -> Iterator[tuple[str, list[tuple[float, int, int]]]]:
        """Distinct words in sorted order, each with the best cut of all its prefixes.

        A prefix of the marked word has its score, its number of tokens and
        where its last token begins, or a negative place if that is spelled in
        bytes. Equal scores prefer the longer last piece. The list is used
        again for the next word.
        """
        path = ""
        forward = [(0.0, 0, 0)]
        for word in sorted(words):
            marked = WORD_START + word
            shared = 0
            for mine, last in zip(marked, path, strict=False):
                if mine != last:
                    break
                shared += 1
            del forward[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                width = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                score, tokens, _ = forward[end - 1]
                best, best_tokens, start = score + width * BYTE_SCORE, tokens + width, -end
                for begin in range(max(0, end - self.longest), end):
                    piece = self.scores.get(marked[begin:end])
                    if piece is not None and forward[begin][0] + piece > best:
                        best, best_tokens, start = forward[begin][0] + piece, forward[begin][1] + 1, begin
                forward.append((best, best_tokens, start))
            path = marked
            yield word, forward

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word, with its word-start mark."""
        return {word: forward[-1][1] for word, forward in self.best_cuts(words)}

    def piece_counts(self, words: dict[str, int]) -> tuple[dict[str, int], float]:
        """How often each piece is used in the best cuts of ``words``, which occur so many times, and their log-likelihood."""
        used: dict[str, int] = {}
        likelihood = 0.0
        for word, forward in self.best_cuts(words):
            times, marked, end = words[word], WORD_START + word, len(forward) - 1
            likelihood += times * forward[-1][0]
            while end:
                begin = forward[end][2]
                if begin < 0:
                    end -= 1
                    continue
                piece = marked[begin:end]
                used[piece] = used.get(piece, 0) + times
                end = begin
        return used, likelihood


def word_table(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct words of all texts with their number ``n``, in sorted order so that neighbours share prefixes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for words in batch["text"].str.split():
                found.update(words)
            if len(found) > WORDS_COUNTED:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy("word")


def fit_unigram(docs: DataFrame, pieces: Iterable[str], text: str = "text", rounds: int = ROUNDS) -> tuple[UnigramVocabulary, list[float]]:
    """Probabilities of ``pieces`` (by falling frequency) fitted to all texts, and the log-likelihood before each round.

    Pieces that no cut uses are dropped. Without any word the pieces keep the
    probabilities of their ranks.
    """
    vocabulary, likelihoods = UnigramVocabulary.from_pieces(pieces), []
    words = stored(word_table(docs, text))
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

        def use(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, used, likelihood = UnigramVocabulary(**shared.value), Counter(), 0.0
            for batch in batches:
                counts, part = known.piece_counts(dict(zip(batch["word"], batch["n"].tolist(), strict=True)))
                used.update(counts)
                likelihood += part
            if likelihood:
                yield pd.DataFrame({"piece": [*used, None], "n": [*map(float, used.values()), likelihood]})

        sums = words.mapInPandas(use, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect()
        found = {piece: n for piece, n in sums if piece is not None}
        if not found:
            break
        likelihoods += [n for piece, n in sums if piece is None]
        vocabulary = UnigramVocabulary.from_counts(found)
    return vocabulary, likelihoods


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    Words are cut at white space. Null, empty and blank texts count 0. Rows are
    counted one by one, so repeated rows and null keys come out as they came
    in, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words_known = UnigramVocabulary(**shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            split = [(t or "").split() for t in batch]
            known.update(words_known.count_words({w for words in split for w in words if w not in known}))
            yield pd.DataFrame({"n_words": [len(words) for words in split],
                                "n_tokens": [sum([known[w] for w in words]) for words in split]})

    return docs.select(F.col(key).alias("doc_id"), counted(F.col(text)).alias("count")).select("doc_id", "count.*")
