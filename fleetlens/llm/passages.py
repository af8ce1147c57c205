"""Passages that documents share, found by content-defined chunking.

A text is cut into chunks after certain words. A gear hash rolls over its bytes; of each few words in a row, the one
where the hash is smallest ends a chunk. So chunks vary in length up to that number of words, and where they end
depends on the words nearby alone: an insertion shifts nothing but the chunks around it. White space doesn't count.

Chunks are deduplicated by digest: the document with the smallest doc_id keeps a chunk, in all others it is
repeated. Repeated chunks in a row form a passage. At either end it goes on as far as the words around the kept chunk
do, which are fetched for a chunk near each end only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import saved

GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
HASHED = 8  # bytes that the rolling hash covers, in four words at most
SOLID = np.array([not bytes([b]).isspace() for b in range(256)])
NEAR_END = 3  # chunks among which the longest is looked up around each end of a passage
BY_CHANCE = 4  # words; fewer are often repeated without a passage around them


def longest_chunk(least: int) -> int:
    """Words in the longest chunk, if each passage of ``least`` words is to hold a whole one. Near either end of what
    two texts share, the words beyond can make a difference to where chunks end."""
    return max(2, (least - 2) // 4)


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by where they start."""
    made = 1
    while made * 2 <= width:
        values = np.minimum(values[:-made], values[made:])
        made *= 2
    return np.minimum(values[:len(values) - (width - made)], values[width - made:])


def words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words (runs without ASCII white space) start and end."""
    solid = np.concatenate([[False], SOLID[np.frombuffer(data, np.uint8)], [False]])
    edges = np.nonzero(solid[1:] != solid[:-1])[0]
    return edges[::2], edges[1::2]


def chunks(text: str, least: int) -> tuple[list[int], list[int], list[int]]:
    """The number of the first word, the number of words and the digest of each chunk of a text."""
    data = b" ".join(text.encode("utf-8", "replace").split())
    starts, ends = words(data)
    if len(starts) < least:
        return [], [], []
    h, covered = GEAR[np.frombuffer(data, np.uint8)], 1
    while covered < HASHED:
        h[covered:] += h[:-covered] << np.uint32(covered)
        covered *= 2
    ordered = h[ends - 1].astype(np.uint64) << np.uint64(32) | np.arange(len(ends), dtype=np.uint64)
    last = np.unique(_running_minimum(ordered, longest_chunk(least)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = last if last[-1] == len(ends) - 1 else np.append(last, len(ends) - 1)
    first = np.concatenate([[0], last[:-1] + 1])
    digests = [_digest(data[a:b]) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
    return first.tolist(), (last - first + 1).tolist(), digests


def _digest(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def _in_a_row(first: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Which chunks, in order, have enough repeated neighbours to be part of a passage. Most haven't."""
    order = np.lexsort((sizes, first))
    i, n = first[order], sizes[order]
    run = np.cumsum(np.concatenate([[True], (i[1:] != i[:-1] + n[:-1]) & (i[1:] != i[:-1])])) - 1
    return order[np.bincount(run, n)[run] >= longest_chunk(least)]


def _runs(repeated: list, least: int) -> list[list]:
    """Runs of repeated chunks (i, n, digest, keeper, kept_i) without a gap, if they may be part of a passage: chunks of
    few words are repeated by chance, but hardly in a row."""
    runs: list[list] = []
    for chunk in sorted(repeated, key=lambda c: c["i"]):
        if runs and chunk["i"] == runs[-1][-1]["i"] + runs[-1][-1]["n"]:
            runs[-1].append(chunk)
        elif not runs or chunk["i"] > runs[-1][-1]["i"]:  # else of another row with this doc_id
            runs.append([chunk])
    shortest = longest_chunk(least)
    return [run for run in runs if sum(c["n"] for c in run) >= shortest]


def _anchors(run: list) -> list[tuple]:
    """For each document that keeps some words of a run, a chunk near the first and near the last of them, by which to find
    how far the two texts agree. One or two short chunks are kept by documents that have them by chance."""
    kept: dict[int, list] = {}
    for c in run:
        kept.setdefault(c["keeper"], []).append(c)
    longest = lambda some: max(some, key=lambda c: c["n"])
    return [(longest(own[:NEAR_END]), longest(own[-NEAR_END:])) for own in kept.values() if sum(c["n"] for c in own) >= BY_CHANCE]


def _around(text: str, first: list[int], sizes: list[int], digests: list[int], least: int) -> list[tuple[int, bytes, bytes]]:
    """(digest, before, after): the words around chunks, as many as can lie between a passage's end and its anchor."""
    found, own = text.encode("utf-8", "replace").split(), []
    reach = (NEAR_END + 1) * longest_chunk(least) + HASHED
    for i, n, digest in zip(first, sizes, digests, strict=True):
        if _digest(b" ".join(found[i:i + n])) == digest:  # else of another row with this doc_id
            own.append((digest, b" ".join(found[max(0, i - reach):i]), b" ".join(found[i + n:i + n + reach])))
    return own


def _alike(a: Iterator[bytes], b: Iterator[bytes]) -> int:
    """How many words two texts have in common at their start."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _passages(text: str, repeated: list, around: dict[int, tuple[bytes, bytes]], least: int) -> list[tuple[int, int, int, int]]:
    """(start, end, words, keeper) in code points, of each passage that is repeated."""
    data = text.encode("utf-8", "replace")
    own, stretches = data.split(), []
    for run in _runs([c for c in repeated if _digest(b" ".join(own[c["i"]:c["i"] + c["n"]])) == c["digest"]], least):
        for left, right in _anchors(run):
            before, after = around.get(left["digest"], (b"", b""))[0].split(), around.get(right["digest"], (b"", b""))[1].split()
            end = right["i"] + right["n"]
            a = left["i"] - _alike(reversed(before), reversed(own[max(0, left["i"] - len(before)):left["i"]]))
            stretches.append((a, end + _alike(iter(after), iter(own[end:end + len(after)])), left["keeper"]))
    joined: list[list[int]] = []
    for a, b, keeper in sorted(s for s in stretches if s[1] - s[0] > least // 2):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b, keeper])
    starts, ends = words(data)
    found, at, done = [], 0, 0
    for a, b, keeper in (j for j in joined if j[1] - j[0] >= least):
        start = at + len(data[done:starts[a]].decode())
        at, done = start + len(data[starts[a]:ends[b - 1]].decode()), ends[b - 1]
        found.append((start, at, b - a, keeper))
    return found


CHUNK = "struct<i:int,n:int,digest:long,keeper:long,kept_i:int>"


def shared_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """One row per document that repeats a passage of a document with a smaller doc_id: doc_id,
    passages (array of start, end, words, kept_doc_id; in code points) and text without them.

    Every repeated passage of at least ``min_words`` whole words is found, up to its first and last
    word and whatever white space is between them, and none that is shorter. Repeated stretches of over half as many
    words that overlap or touch count as one passage, also if they come from several documents. Where several earlier
    documents share different parts of a passage, its ends may be off by some words. Repeats within one document don't count. Null and
    empty texts and rows without doc_id repeat nothing, and are repeated by nothing."""
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([chunks(t, min_words) for t in texts], columns=["i", "n", "digest"])

    some = docs.where("doc_id IS NOT NULL AND text <> ''")
    cut = some.select("doc_id", F.pandas_udf(of, "i array<int>, n array<int>, digest array<long>")("text").alias("c"))
    found = saved(cut.select("doc_id", F.explode(F.arrays_zip("c.i", "c.n", "c.digest")).alias("c")).select("doc_id", "c.*"))
    # a table of its own, so that the places of a very frequent chunk can be split over tasks
    shared = saved(found.groupBy("digest").agg(F.min(F.struct("doc_id", "i")).alias("kept"), F.max("doc_id").alias("last")).where(
        "kept.doc_id < last").select("digest", F.col("kept.doc_id").alias("keeper"), F.col("kept.i").alias("kept_i")))

    def in_runs(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for of_doc in zip(*batch, strict=True):
                likely = np.array(of_doc)[:, _in_a_row(of_doc[0], of_doc[1], min_words)].T.tolist()
                runs = _runs([dict(zip(("i", "n", "digest", "keeper", "kept_i"), c, strict=True)) for c in likely], min_words)
                rows.append(([c for run in runs for c in run], [c for run in runs for pair in _anchors(run) for c in pair]))
            yield pd.DataFrame(rows, columns=["chunks", "anchors"])

    made = F.pandas_udf(in_runs, f"chunks array<{CHUNK}>, anchors array<{CHUNK}>")
    repeated = saved(found.join(shared, "digest").where("doc_id > keeper").groupBy("doc_id").agg(
        F.collect_list(F.struct("i", "n", "digest", "keeper", "kept_i").cast(CHUNK)).alias("c")).select("doc_id", made("c.i", "c.n", "c.digest", "c.keeper", "c.kept_i").alias("r")).select(
        "doc_id", "r.*").where(F.size("anchors") > 0))
    ends = saved(repeated.select("doc_id", F.explode("anchors").alias("c")).select("doc_id", "c.*"))

    def context(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_around(*row, min_words) for row in zip(*batch, strict=True)], dtype=object)

    kept = ends.select("digest", "n", "keeper", "kept_i").distinct().groupBy(F.col("keeper").alias("doc_id")).agg(
        F.collect_list(F.struct("kept_i", "n", "digest")).alias("k"))
    words_around = F.pandas_udf(context, "array<struct<digest:long,before:binary,after:binary>>")
    around = saved(some.select("doc_id", "text").join(kept, "doc_id").select(
        F.explode(words_around("text", "k.kept_i", "k.n", "k.digest")).alias("a")).select("a.*").dropDuplicates(["digest"]))
    known = ends.select("doc_id", "digest").distinct().join(around, "digest").groupBy("doc_id").agg(
        F.collect_list(F.struct("digest", "before", "after")).alias("a"))

    def without(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, repeated_chunks, of_ends, before, after in zip(*batch, strict=True):
                passages = _passages(text, list(repeated_chunks), dict(zip(of_ends, zip(before, after, strict=True), strict=True)), min_words)
                ends_, starts = [0, *(p[1] for p in passages)], [*(p[0] for p in passages), len(text)]
                rows.append((passages, "".join(text[a:b] for a, b in zip(ends_, starts, strict=True))))
            yield pd.DataFrame(rows, columns=["passages", "text"])

    result = F.pandas_udf(without, "passages array<struct<start:int,end:int,words:int,kept_doc_id:long>>, text string")
    return some.select("doc_id", "text").join(repeated.select("doc_id", "chunks").join(known, "doc_id"), "doc_id").select(
        "doc_id", result("text", "chunks", "a.digest", "a.before", "a.after").alias("p")).select("doc_id", "p.*").where(F.size("passages") > 0)
