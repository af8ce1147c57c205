"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits: bit i is set if it is set in over half of the XXH64 hashes of the
text's word shingles. Two documents are linked if their fingerprints differ in few bits.

Candidates come from keys that linked fingerprints must share. A fingerprint is cut into three
segments. With at most 2 differing bits, one segment is free of errors and the next holds at most
2, so both fingerprints have a key made of the first segment's value and a shared Golay
codeword of the next (see ``golay``). Pairs under one key are verified bit by bit.

A key under which very many fingerprints meet (a large family of near copies) is not turned
into pairs. Its members are linked through the values that lie within one bit of them: two
fingerprints have such a value in common exactly if they differ in 2 bits or fewer, and only 65
fingerprints can surround any value. Links between members are the same either way.

Identical fingerprints count once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .golay import fuzzy_indices
from .store import saved

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint (unsigned) of one text; 0 if it is null or has no word.

    A-Z are lower-cased, words are runs without ASCII white space, and a text with fewer words
    than ``shingle`` has one shingle, its whole word sequence."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = max(0, len(words) - shingle)
    pieces = (joined[a:b] for a, b in zip(starts[:last + 1], ends[min(shingle, len(words)) - 1:], strict=True))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) of whole texts, the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fp"))


def _keys(values: np.ndarray) -> list[np.ndarray]:
    """The bucket keys of each fingerprint: segment number, its value, a codeword of the next."""
    rows, keys = [], []
    parts = [((values >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    for i, exact in enumerate(parts):
        j = (i + 1) % len(parts)
        row, index = fuzzy_indices(parts[j], SEGMENTS[j][1])
        rows.append(row)
        keys.append((i << 34) | (exact[row] << 12) | index)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return np.split(np.concatenate(keys)[order], np.searchsorted(row[order], np.arange(1, len(values))))


def bucket_keys(fps: pd.Series) -> pd.Series:
    return pd.Series(_keys(fps.to_numpy(np.int64).view(np.uint64))) if len(fps) else pd.Series([], dtype=object)


def links(distinct: DataFrame, max_bits: int = 2, pairs_up_to: int = 32) -> DataFrame:
    """(a, b) links that connect all fingerprints (column fp, distinct) which differ in at most
    ``max_bits`` (0 to 2) bits, directly or through others.

    Keys with up to ``pairs_up_to`` fingerprints yield verified pairs; larger ones link their
    members through values within one bit (see the module)."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the Golay keys find fingerprints that differ in at most 2 bits")
    keys = F.pandas_udf(bucket_keys, "array<long>")
    keyed = saved(distinct.select("fp", F.explode(keys("fp")).alias("key")))
    sizes = keyed.groupBy("key").count().where("count > 1")
    few = keyed.join(sizes.where(F.col("count") <= pairs_up_to), "key").groupBy("key").agg(
        F.collect_list("fp").alias("fps"))
    pairs = few.select("fps", F.explode("fps").alias("a")).select("a", F.explode("fps").alias("b")).where(
        (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    if max_bits == 0:
        return pairs
    many = keyed.join(sizes.where(F.col("count") > pairs_up_to), "key").select("fp").distinct()
    flips = F.expr("transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i))")
    if max_bits == 2:
        around = many.select("fp", F.explode(F.concat(F.array("fp"), flips)).alias("centre"))
        balls = around.groupBy("centre").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
        stars = balls.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a > b")
    else:
        stars = many.select("fp", F.explode(flips).alias("b")).join(
            many.select(F.col("fp").alias("b")), "b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs`` (doc_id, text).

    The fingerprint has 16 lower-case hex digits. component_id is the smallest doc_id reachable
    through links, the document's own included. Null and wordless texts have fingerprint zero and
    are linked like any other; a null doc_id keeps its row and is never a component's id.
    Other columns are ignored, and an empty table gives an empty result."""
    known = saved(fingerprints(docs, shingle))
    distinct = saved(known.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    found = components(links(distinct, max_bits)).withColumnRenamed("node", "fp")
    member = distinct.join(found, "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = member.join(lowest, "component").select("fp", "component_id")
    return known.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                            "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.
    Texts that share a doc_id are told apart by a hash, and of a row that is repeated with the same text
    one stays. Rows without a doc_id can't be told apart and stay."""
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash")))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, max_bits)
    dropped = found.where("component_id < doc_id").select(F.col("doc_id").alias("_key"))
    unknown = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = docs.select(key.alias("_key"), unknown.alias("_unknown"), F.struct("*").alias("doc"))  # names in docs can't clash
    return rows.join(dropped, "_key", "left_anti").dropDuplicates(["_key", "_unknown"]).select("doc.*")
