"""URL filtering by host and path rules and by a list of URLs.

The longest rule that fits a URL decides. Where none does, the URL is blocked if the list has it in any
spelling that leads to the same page. A blocked Bloom filter of the listed URLs answers most lookups
where the URL is read: a URL selects one block of 256 bits and 8 bits in it, and if one of them is
not set, the URL isn't listed. Possible hits alone go on to an exact hash join with the list.

The filter's size is bounded: beyond ``MOST_BLOCKS`` blocks it lets more false hits through, which
the join removes, but is never larger to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 19  # of 32 bytes: 16 MB
WORDS = 8  # of 32 bits in a block; a URL sets one bit in each
SALTS = np.array([2 * i + 0x9E3779B1 for i in range(0, 8000, 1000)], np.uint64)  # odd numbers


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str  # with its leading slash


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty
    if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for all URLs of a page: no scheme, ``www.``, fragment, tracking parameters or
    closing slash; other parameters in order. Null without a host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)|^$")))
    page = F.concat(F.regexp_replace(host(url), r"^www\.|:(80|443)$", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(host(url) != "", F.when(F.size(kept) > 0, F.concat(page, F.lit("?"), F.array_join(kept, "&"))).otherwise(page))


def deciding_rule(rules: Iterable[Rule], host_: Column, path_: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does. A rule fits its host and
    all subdomains, if the path starts with the rule's. Of equally long ones a block wins."""
    fits = [F.when(((host_ == r.host) | host_.endswith("." + r.host)) & path_.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block"))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and a mask for each of its words."""
    h = hashes.view(np.uint64)
    bits = ((h & np.uint64(0xFFFFFFFF))[:, None] * SALTS & np.uint64(0xFFFFFFFF)) >> np.uint64(27)
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), np.uint32(1) << bits.astype(np.uint32)


def bloom_filter(hashes: DataFrame, blocks: int) -> np.ndarray:
    """The filter (blocks, words) of a column ``h`` of 64-bit hashes. Tasks set bits in filters of
    their own; what comes back is one row for each block in use."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros((blocks, WORDS), np.uint32)
        for batch in batches:
            at, masks = _places(batch.h.to_numpy(np.int64), blocks)
            np.bitwise_or.at(own, at, masks)
        used = np.nonzero(own.any(1))[0]
        yield pd.DataFrame({"block": used} | {f"w{i}": own[used, i].astype(np.int64) for i in range(WORDS)})

    words = [f"w{i}" for i in range(WORDS)]
    rows = hashes.mapInPandas(of, ", ".join(f"{c} long" for c in ["block", *words])).groupBy("block").agg(
        *[F.bit_or(c).alias(c) for c in words]).toPandas()
    made = np.zeros((blocks, WORDS), np.uint32)
    made[rows.block.to_numpy(np.int64)] = rows[words].to_numpy(np.uint32)
    return made


def judge(pages: DataFrame, rules: Iterable[Rule], listed: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule (null where none fits),
    verdict and listed (whether the list decided). ``listed`` has a column ``url``.

    URLs that are null or lack ``://`` have an empty host and path, fit no rule, can't be listed and
    are allowed. Null or repeated list entries do no harm; an empty list blocks nothing."""
    entries = listed.select(canonical(F.col("url")).alias("page")).where("page IS NOT NULL").distinct()
    blocks = int(min(MOST_BLOCKS, max(1, entries.count() // 16)))
    shared = pages.sparkSession.sparkContext.broadcast(bloom_filter(entries.select(F.xxhash64("page").alias("h")), blocks))

    def of(hashes: pd.Series) -> pd.Series:
        at, masks = _places(hashes.to_numpy(np.int64), blocks)
        return pd.Series(((shared.value[at] & masks) == masks).all(1))

    maybe = F.pandas_udf(of, "boolean")
    ruled = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn(
        "_r", deciding_rule(rules, F.col("host"), F.col("path"))).withColumn(
        "_page", F.when(F.col("_r").isNull(), canonical(F.col("url")))).withColumn(
        "_maybe", F.col("_page").isNotNull() & maybe(F.xxhash64("_page")))
    result = ["page_id", "host", "path", F.col("_r.rule").alias("rule")]
    sure = ruled.where(~F.col("_maybe")).select(*result, F.coalesce("_r.verdict", F.lit("allow")).alias("verdict"), F.lit(False).alias("listed"))
    hits = ruled.where("_maybe").join(entries.select(F.col("page").alias("_page"), F.lit(True).alias("_hit")), "_page", "left")
    return sure.unionByName(hits.select(*result, F.when(F.col("_hit"), "block").otherwise("allow").alias("verdict"),
                                        F.coalesce("_hit", F.lit(False)).alias("listed")))
