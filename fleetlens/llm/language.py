"""Language identification with piece unigrams, summed over all segmentations.

For each language, every piece of a fixed public vocabulary has a probability. A word can be cut
into pieces in many ways; its probability is the sum over all of them, which a forward pass
computes letter by letter. Words are independent, so a text's log probability is the sum over
its words, and a word that was scored before is not scored again.

Probabilities are learned by expectation maximisation on a bounded sample of labelled documents:
each round, tasks spread the count of every word over its segmentations, and one row for each
language and piece comes back.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
TAUGHT = 32  # letters of a word that training looks at together; scoring takes whole words
GROUP_LETTERS = 600_000  # in words that are scored side by side
CACHED_WORDS = 200_000
UNDETERMINED = "und"


def read_pieces(model: str) -> list[str]:
    """The pieces of a SentencePiece model that are letters only, in lower case, sorted."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    found = (pieces.id_to_piece(i).lstrip("▁").lower() for i in range(pieces.get_piece_size()))
    return sorted({p for p in found if p.isalpha()})


FACTOR, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


class Segmenter:
    """Finds the pieces in words of equal length. Piece ``len(pieces)`` is any other letter."""

    def __init__(self, pieces: list[str]):
        beginnings, whole = set(), []
        for piece in pieces:
            running = 0
            for c in piece:  # a running hash of code points
                running = (running + ord(c) + 1) * FACTOR & MASK
                beginnings.add(running)
            whole.append(running)
        hashes = np.array(whole, np.uint64)
        self.ids, self.unknown = np.argsort(hashes), len(pieces)
        self.hashes, self.beginnings = hashes[self.ids], np.sort(np.array([*beginnings], np.uint64))

    def spans(self, words: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces): which words have a piece there, ordered by start."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64) + np.uint64(1)
        for start in range(codes.shape[1]):
            rows, running = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, codes.shape[1] + 1):
                running = (running + codes[rows, end - 1]) * np.uint64(FACTOR)  # wraps around at 64 bits
                at = np.minimum(np.searchsorted(self.hashes, running), len(self.hashes) - 1)
                hit = self.hashes[at] == running
                if end == start + 1:
                    yield start, end, rows, np.where(hit, self.ids[at], self.unknown)
                elif hit.any():
                    yield start, end, rows[hit], self.ids[at[hit]]
                at = np.minimum(np.searchsorted(self.beginnings, running), len(self.beginnings) - 1)
                more = self.beginnings[at] == running
                rows, running = rows[more], running[more]
                if not len(rows):
                    break

    def forward(self, words: Sequence[str], chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word's beginnings (letters + 1, words, languages), and the logarithm of what the
        last one was multiplied by; ``chances`` has a row for each piece. Every ``TAUGHT`` letters, sums are scaled
        up again, so that the probability of a word of any length can be told."""
        sums = np.zeros((len(words[0]) + 1, len(words), chances.shape[1]))
        sums[0], scale, scaled = 1, np.zeros(sums.shape[1:]), 0
        for start, end, rows, pieces in self.spans(words):
            if start >= scaled + TAUGHT:
                by, scaled = 1 / sums[start], start
                sums[start:start + 64] *= by  # as far as pieces that began earlier reach
                scale += np.log(by)
            sums[end, rows] += sums[start, rows] * chances[pieces]
        return sums, scale

    def expected(self, words: Sequence[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all segmentations by probability."""
        before, spans = self.forward(words, chances[:, None])[0][:, :, 0], list(self.spans(words))
        after = np.zeros_like(before)
        after[-1] = counts / before[-1]
        used = np.zeros(len(chances))
        for start, end, rows, pieces in reversed(spans):
            weight = chances[pieces] * after[end, rows]
            after[start, rows] += weight
            used += np.bincount(pieces, weight * before[start, rows], len(chances))
        return used


def _by_length(items: Iterable, length: Callable) -> Iterator[list]:
    """Groups of items of equal length and of bounded size, shortest first, otherwise in order."""
    for letters, group in groupby(sorted(items, key=length), key=length):
        while part := list(islice(group, max(1, GROUP_LETTERS // letters))):
            yield part


def _parts(word: str) -> list[str]:
    return [word[i:i + TAUGHT] for i in range(0, len(word), TAUGHT)]


def train(labelled: DataFrame, pieces: list[str], docs_per_language: int = 400, rounds: int = 2) -> dict:
    """A model from ``labelled`` (doc_id, text, lang): its languages in order, and the
    probability of each piece in each of them.

    At most about ``docs_per_language`` documents of each language are used, those with the
    lowest hashes of doc_id; that bounds the cost of training, not of what the model is applied to. Words of over
    ``TAUGHT`` letters teach in parts of that length.
    Rows without text or lang teach nothing; without any, the model knows no language."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_003)) / 1_000_003
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(docs_per_language / n)) for k, n in sizes.items()], F.lit(0.0))
    drawn = labelled.where(place < share)
    words = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = words.groupBy("lang", "word").count().persist()
    chances = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    for _ in range(rounds if languages else 0):
        used = np.zeros_like(chances)
        for r in _expected_counts(counts, pieces, languages, chances).collect():
            used[r.piece, r.language] = r.used
        chances = (used + 0.05) / (used + 0.05).sum(0)
    counts.unpersist()
    return {"languages": languages, "pieces": pieces, "chances": chances}


def _expected_counts(counts: DataFrame, pieces: list[str], languages: list[str], chances: np.ndarray) -> DataFrame:
    """(language, piece, used): one row for each language and piece that its words use."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter, used = Segmenter(pieces), np.zeros_like(chances)
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                column = languages.index(lang)
                parts = [(p, n) for w, n in zip(rows.word, rows["count"], strict=True) for p in _parts(w)]
                for group in _by_length(parts, lambda part: len(part[0])):
                    texts, n = zip(*group, strict=True)
                    used[:, column] += segmenter.expected(texts, np.array(n, float), chances[:, column])
        piece, language = np.nonzero(used)
        yield pd.DataFrame({"language": language, "piece": piece, "used": used[piece, language]})

    return counts.mapInPandas(of, "language int, piece int, used double").groupBy("language", "piece").agg(
        F.sum("used").alias("used"))


class Scorer:
    def __init__(self, model: dict):
        self.languages, self.chances = model["languages"], model["chances"]
        self.segmenter = Segmenter(model["pieces"])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        scores = np.zeros((len(new), len(self.languages)))
        for group in _by_length(range(len(new)), lambda i: len(new[i])):
            sums, scale = self.segmenter.forward([new[i] for i in group], self.chances)
            scores[group] = np.log(sums[-1]) - scale
        self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, scores])

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        for at in range(0, len(texts), 512):
            if len(self.known) > CACHED_WORDS:
                self.forget()
            words = [LETTERS.findall((t or "").lower()) for t in texts[at:at + 512]]
            self.learn(set().union(*words))
            for text, found in zip(texts[at:at + 512], words, strict=True):
                if not self.languages or not any(map(str.isalpha, text or "")):
                    yield UNDETERMINED, 0.0
                    continue
                total = self.scores[np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))].sum(0)
                yield self.languages[best := int(total.argmax())], float(1 / np.exp(total - total[best]).sum())


_scorers: dict[str, Scorer] = {}  # one for each Python worker and model


def identify(docs: DataFrame, model: dict) -> Column:
    """A column (lang_pred string, score double) for ``docs``, from the whole ``text`` alone.

    The score is the language's share of the text's probability under all languages. A text that
    is null or has no letter is ``und`` with score 0, and so is every text under a model without
    languages. Ties go to the language that comes first. Words of any length are scored whole; a word of a
    million letters takes about a minute."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary, whatever the corpus
    name = uuid.uuid4().hex

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if name not in _scorers:
            _scorers.clear()
            _scorers[name] = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame(_scorers[name].predict(list(texts)), columns=["lang_pred", "score"])

    return F.pandas_udf(of, "lang_pred string, score double")("text")
