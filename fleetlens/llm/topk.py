"""Exact top-k search by integer inner product, in three phases with a uniform threshold.

The components of a vector are dealt into a few slices; each slice gives every candidate a partial
score, and the partial scores add up to the score.

1. For each query, every slice names its best candidates. Their full scores are gathered, and the
   k-th best is a safe cutoff: the true k-th best can't be below it.
2. The cutoff goes out with the queries. A candidate that reaches it must reach the cutoff divided by
   the number of slices in one slice at least, so only those candidates are collected.
3. Their full scores are resolved exactly, and the k best remain.

Queries and candidates meet in blocks of bounded size, each pair of blocks in a task's hands at a
time, so neither side is broadcast or gathered whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import saved

EXACT = 1 << 53  # whole numbers below this are exact as doubles


def scaled(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, values): each component x as floor(factor * x). Rows without vec_id or vector, and
    those with null or non-finite components, are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)).alias("values"))


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    made = np.zeros((len(values), width), np.int64)
    for row, v in zip(made, values, strict=True):
        row[:len(v)] = v
    return made


def _partials(q: pd.DataFrame, c: pd.DataFrame, slices: int) -> np.ndarray:
    """Partial scores (slices, queries, candidates), exact."""
    width = max(len(v) for values in (q["values"], c["values"]) for v in values)
    a, b = _matrix(q["values"], width), _matrix(c["values"], width)
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < EXACT:
        a, b = a.astype(float), b.astype(float)
    return np.stack([(a[:, i::slices] @ b[:, i::slices].T).astype(np.int64) for i in range(slices)])


def _rows(q: pd.DataFrame, c: pd.DataFrame, at: np.ndarray, which: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of the given (query, candidate) places for each query, ties to smaller ids."""
    found = pd.DataFrame({"query_id": q.vec_id.to_numpy()[at], "vec_id": c.vec_id.to_numpy()[which], "score": scores})
    found = found[found.query_id != found.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Each row in its block of one side, once for every block of the other."""
    return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, slices: int = 4, block_rows: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k highest scores against every other row, or of
    all if there are fewer; ties go to the smaller vec_id. ``vectors`` is the result of ``scaled``
    and ``is_query`` a condition on vec_id. Rows that repeat a vec_id are separate candidates, but
    never for a query of the same id; queries that repeat an id count once."""
    vectors = saved(vectors)
    queries = saved(vectors.where(is_query).dropDuplicates(["vec_id"]))
    n, m = math.ceil(queries.count() / block_rows) or 1, math.ceil(vectors.count() / block_rows) or 1
    candidates = _dealt(vectors, "c", m, "q", n).groupBy("q", "c")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    result = "query_id long, vec_id long, score long"

    def gathered(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        partial = _partials(q, c, slices)
        total, named = partial.sum(0), np.zeros(partial.shape[1:], bool)
        most = min(k + 1, len(c))  # the query itself may be among them
        for scores in partial:
            np.put_along_axis(named, np.argpartition(-scores, most - 1, axis=1)[:, :most], True, axis=1)
        at, which = np.nonzero(named)
        return _rows(q, c, at, which, total[at, which], k)

    asked = _dealt(queries, "q", n, "c", m).groupBy("q", "c")
    lists = asked.cogroup(candidates).applyInPandas(gathered, result)
    cutoffs = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff"))

    def resolved(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        partial = _partials(q, c, slices)
        cutoff = q.cutoff.fillna(-np.inf).to_numpy(float)[:, None]
        at, which = np.nonzero((partial >= cutoff / slices).any(0))
        total = partial[:, at, which].sum(0)
        enough = total >= cutoff[at, 0]
        return _rows(q, c, at[enough], which[enough], total[enough], k)

    informed = queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    found = _dealt(informed, "q", n, "c", m).groupBy("q", "c").cogroup(candidates).applyInPandas(resolved, result)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
