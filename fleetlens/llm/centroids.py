"""Clusters of vectors around centroids, by exact integer arithmetic.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps distances but for a constant factor.
Squared differences of the coefficients are added up from coarse to fine. As such a sum only grows, a centroid
whose sum so far exceeds the whole distance to another one can't be the nearest, and its other coefficients are
never looked at. Only whole numbers are added, so ties are true ties and every run gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import saved

LARGEST = 1 << 24  # whole components up to this size keep squared distances within 64 bits


def _butterfly(rows: np.ndarray) -> np.ndarray:
    """Sums and differences of halves, of their halves, and so on."""
    width = rows.shape[1]
    while width > 1:
        halves = rows.reshape(len(rows), -1, 2, width // 2)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows.shape)
        width //= 2
    return rows


@cache
def _coarse_first(size: int) -> np.ndarray:
    """The order of coefficients by how often the sign changes along what they measure."""
    return np.argsort((np.diff(_butterfly(np.eye(size, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of each row, the coarsest first."""
    return _butterfly(rows)[:, _coarse_first(rows.shape[1])]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first one of several) and its squared distance."""
    n = vectors.shape[1]
    x, c = transform(vectors), transform(centroids)
    level = max(1, n // 8)
    sums = ((x[:, None, :level] - c[None, :, :level]) ** 2).sum(2)
    enough = ((x - c[sums.argmin(1)]) ** 2).sum(1)  # the whole distance to the one that looks nearest
    row, which = np.nonzero(sums <= enough[:, None])
    left = sums[row, which]
    while level < n:
        left = left + ((x[row, level:2 * level] - c[which, level:2 * level]) ** 2).sum(1)
        near = left <= enough[row]
        row, which, left, level = row[near], which[near], left[near], 2 * level
    whole = np.full(sums.shape, np.iinfo(np.int64).max)
    whole[row, which] = left
    best = whole.argmin(1)
    return best, whole[np.arange(len(x)), best] // n


def _integers(column: pd.Series, scale: int) -> np.ndarray:
    whole = np.floor(np.stack(column.to_numpy()).astype(np.float64) * scale)
    if np.abs(whole).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} are too large for exact distances")
    return whole.astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            if len(batch):
                rows = _integers(batch["vector"], scale)
                cluster, _ = nearest(rows, centroids)
                counts += np.bincount(cluster, minlength=k)
                np.add.at(sums, cluster, rows)
        yield pd.DataFrame({"cluster": range(k), "n": counts, "sums": list(sums)})

    parts = vectors.select("vector").mapInPandas(add_up, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    moved = centroids.copy()
    for cluster, n, sums in totals.where("n > 0").collect():  # one row for each centroid
        moved[cluster] = [s // n for s in sums]
    return moved


def cluster(embeddings: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over its cluster and over all vectors) and centroid_sha256 (of its centroid's components, joined by commas).

    Each component x counts as floor(``scale`` * x). ``k`` vectors drawn by a hash of ``seed`` and vec_id are the
    first centroids; there are fewer if there are fewer vectors. After each of ``rounds`` rounds a centroid moves
    to the mean of its vectors, rounded down, and one without vectors stays. A vector between equally near
    centroids goes to the one with the smaller number.

    Vectors that are null, haven't ``size`` components (a power of two) or hold null or non-finite ones have no row;
    repeated rows each have one. Components whose size is over 2**24 / ``scale`` raise an error. ``embeddings`` is read
    ``rounds`` + 2 times, so save it first if it is costly to compute. Only centroids pass through the driver."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = embeddings.where((F.size("embedding") == size) & finite).select("vec_id", vector.alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(k).toPandas()
    centroids = _integers(first["vector"], scale) if len(first) else np.zeros((1, size), np.int64)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(vectors, centroids, scale)

    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = nearest(_integers(batch, scale), centroids) if len(batch) else ([], [])
            yield pd.DataFrame({"cluster": found[0], "distance": found[1]})

    assigned = saved(vectors.select("vec_id", F.pandas_udf(assign, "cluster int, distance long")("vector").alias("a")).select("vec_id", "a.*"))
    inertia = {c: total for c, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    spark = embeddings.sparkSession
    about = spark.createDataFrame([(c, total, sum(inertia.values()), ",".join(map(str, centroids[c]))) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(about), "cluster").select(  # at most k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
