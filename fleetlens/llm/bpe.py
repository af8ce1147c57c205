"""Byte-level BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

A word starts as its bytes. The tree's leaves hold, for each symbol, the rank of its pair with the
next one and its position; every inner node holds the smaller of its two children, so the root is the
leftmost pair of lowest rank. Merging that pair changes three leaves at most, and each change goes up
the tree in logarithmic time. Merging ends when the root holds no mergeable pair.

Words of similar length are merged side by side in numpy arrays, one tree per row; where only a few are
alike, such as very long ones, each has a tree in a list. Words that were encoded before come from a
bounded cache. A word of a million letters takes some seconds and about 200 MB.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import read_tokenizer, token_bytes

# How byte-level vocabularies split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = int(np.iinfo(np.int64).max)
CACHED_WORDS = 200_000
CELLS = 1 << 20  # symbols that are merged side by side
FEW = 16  # words up to which a tree for each is faster than arrays


class Encoder:
    def __init__(self, parts: dict):
        vocab, merges, added = parts["vocab"], parts["merges"], parts["added"]
        self.base = np.zeros(256, np.int64)
        self.bytes = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in vocab.items():
            if token not in added:
                self.bytes[i] = token_bytes(token)
                if len(self.bytes[i]) == 1:
                    self.base[self.bytes[i][0]] = i
        for token, i in added.items():
            self.bytes[i] = token.encode()
        pairs = np.array([(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 2)
        order = np.argsort(pairs[:, 0], kind="stable")
        self.pairs, self.ranks, self.made = pairs[order, 0], order, pairs[order, 1]
        self.merges = dict(zip(self.pairs.tolist(), zip(order.tolist(), self.made.tolist(), strict=True), strict=True))
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (``NEVER`` if it doesn't merge) and the symbol that it makes."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[at], NEVER), self.made[at]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids (little-endian, 32 bits each) of words, whose trees have as many leaves as the
        longest needs."""
        lengths = np.array([len(w) for w in words])
        leaves = 1 << max(1, int(lengths.max() - 1).bit_length())
        bits = leaves.bit_length() - 1
        n, rows = len(words), np.arange(len(words))
        columns = np.arange(leaves)
        symbols = np.full((n, leaves + 1), -1, np.int64)
        inside = columns < lengths[:, None]
        symbols[:, :leaves][inside] = self.base[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(columns + 1, (n, 1))  # the next symbol that is left, ``leaves`` if none is
        before = after - 2
        rank, _ = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree = np.full((n, 2 * leaves), NEVER, np.int64)
        tree[:, leaves:] = np.where(rank == NEVER, NEVER, (rank << bits) | columns)
        for level in range(bits - 1, -1, -1):
            a, b = 1 << level, 2 << level
            tree[:, a:b] = np.minimum(tree[:, b:2 * b:2], tree[:, b + 1:2 * b:2])
        while len(rows := rows[tree[rows, 1] != NEVER]):
            at = tree[rows, 1] & (leaves - 1)
            gone = after[rows, at]
            symbols[rows, at] = self._rank(symbols[rows, at], symbols[rows, gone])[1]
            symbols[rows, gone] = -1
            follows = after[rows, gone]
            after[rows, at] = follows
            has = follows < leaves
            before[rows[has], follows[has]] = at[has]
            self._update(tree, rows, gone, np.full(len(rows), NEVER), leaves)
            for left in (before[rows, at], at):
                ok = left >= 0
                row, left = rows[ok], left[ok]
                rank, _ = self._rank(symbols[row, left], symbols[row, after[row, left]])
                self._update(tree, row, left, np.where(rank == NEVER, NEVER, (rank << bits) | left), leaves)
        left = symbols[:, :leaves] >= 0
        ids = symbols[:, :leaves][left].astype("<u4").tobytes()
        ends = np.cumsum(left.sum(1)) * 4
        return [ids[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, value: np.ndarray, leaves: int) -> None:
        node = leaf + leaves
        tree[rows, node] = value
        while node.size and node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def merge_one(self, word: bytes) -> bytes:
        """Token ids of a single word, as ``merge`` gives them."""
        leaves = 1 << max(1, (len(word) - 1).bit_length())
        bits, merges = leaves.bit_length() - 1, self.merges
        symbols = self.base[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

        def key(left: int) -> int:
            """What the leaf of the symbol at ``left`` holds: its pair's rank, then its place."""
            right = after[left]
            found = merges.get(symbols[left] << 32 | symbols[right]) if right < len(word) else None
            return found[0] << bits | left if found else NEVER

        def update(leaf: int, value: int) -> None:
            node = leaf + leaves
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        tree = [NEVER] * leaves + [key(i) for i in range(len(word))] + [NEVER] * (leaves - len(word))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NEVER:
            at = tree[1] & (leaves - 1)
            gone = after[at]
            symbols[at] = merges[symbols[at] << 32 | symbols[gone]][1]
            symbols[gone] = -1
            after[at] = after[gone]
            if after[at] < len(word):
                before[after[at]] = at
            update(gone, NEVER)
            update(at, key(at))
            if before[at] >= 0:
                update(before[at], key(before[at]))
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words that aren't known yet."""
        new = sorted(((w.encode("utf-8", "replace"), w) for w in words if w not in self.known), key=lambda x: len(x[0]))
        at = 0
        while at < len(new):
            end, most = at, 2 << len(new[at][0]).bit_length()
            while end < len(new) and len(new[end][0]) <= most and (end - at + 1) * most <= CELLS or end == at:
                end += 1
            group = [b for b, _ in new[at:end]]
            ids = self.merge(group) if len(group) > FEW else map(self.merge_one, group)
            self.known.update(zip((w for _, w in new[at:end]), ids, strict=True))
            at = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text, little-endian, 32 bits each."""
        for at in range(0, len(texts), 256):
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            pieces = [[self.words.findall(p) if not i % 2 else p for i, p in enumerate(self.split.split(t) if self.split else [t])]
                      for t in texts[at:at + 256]]
            self.learn({w for text in pieces for words in text[::2] for w in words})
            for text in pieces:
                yield b"".join(self.added[p] if i % 2 else b"".join(map(self.known.__getitem__, p)) for i, p in enumerate(text))

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    parts = shared.value
    if parts["name"] not in _encoders:
        _encoders.clear()
        _encoders[parts["name"]] = Encoder(parts)
    return _encoders[parts["name"]]


def _shared(docs: DataFrame, tokenizer: str):
    parts = read_tokenizer(tokenizer)
    parts["name"] = hashlib.sha256(repr(parts).encode()).hexdigest()
    return docs.sparkSession.sparkContext.broadcast(parts)  # as large as the vocabulary, whatever the corpus


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids`` (array of int) added, the token ids of the whole ``text``; a null or
    empty text has none. ``tokenizer`` is the path of a byte-level BPE tokenizer file, read on the
    driver. Strings of the tokenizer's added tokens in a text become those tokens. An
    ``ids`` column that ``docs`` had before is replaced."""
    shared = _shared(docs, tokenizer)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.frombuffer(i, "<i4") for i in _encoder(shared).encode([t or "" for t in texts])], dtype=object)

    return docs.withColumn("ids", F.pandas_udf(of, "array<int>")("text"))


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` with ``text`` added or replaced, decoded from ``ids``; null ids give an empty text."""
    shared = _shared(tokens, tokenizer)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([_encoder(shared).decode(np.asarray([] if i is None else i, "<u4").tobytes()) for i in ids], dtype=object)

    return tokens.withColumn("text", F.pandas_udf(of, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's token ids and of what
    they decode to, to compare encoders without storing tokens. Null texts count as empty."""
    shared = _shared(docs, tokenizer)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            encoder = _encoder(shared)
            yield pd.DataFrame([(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                                for ids in encoder.encode([t or "" for t in texts])],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.pandas_udf(of, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
