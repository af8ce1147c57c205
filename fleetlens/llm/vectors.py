"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors of cosine c lie sqrt(2 - 2c) apart, and at most as far along any direction. So vectors
are sorted by the cells of a grid of that width on the leading principal dimensions. The sorted
sequence is cut into intervals; two intervals are joined only if their bounding boxes come that
close, and the join halves both again and again, skipping halves that are provably too far apart,
until small blocks remain that are compared in full. No link is missed.

Only vectors with the same label are compared, so the label leads the sort order. Equal vectors
are merged first and count by their number. An interval join returns counts and one
link per vector to the smallest of its kind there, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .store import saved

INTERVAL, BLOCK = 1024, 128


def _units(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(float)
    v /= np.abs(v).max(1, keepdims=True)  # squares of very small or large values stay in range
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def principal_directions(distinct: DataFrame, dims: int) -> dict[int, np.ndarray]:
    """For each vector length, its ``dims`` directions of largest spread. Tasks sum up outer products;
    the driver gets one matrix of sums for each length."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, rows in batch.groupby(batch.embedding.map(len)):
                u = np.column_stack([np.ones(len(rows)), _units(rows.embedding)])
                sums[n] = sums.get(n, 0) + u.T @ u
        for n, s in sums.items():
            i, j = np.triu_indices(n + 1)
            yield pd.DataFrame({"n": n, "i": i, "j": j, "s": s[i, j]})

    rows = distinct.select("embedding").mapInPandas(of, "n int, i int, j int, s double").groupBy("n", "i", "j").agg(
        F.sum("s").alias("s")).toPandas()
    found = {}
    for n, part in rows.groupby("n"):
        s = np.zeros((n + 1, n + 1))
        s[part.i, part.j] = s[part.j, part.i] = part.s
        mean = s[0, 1:] / s[0, 0]
        found[int(n)] = np.linalg.eigh(s[1:, 1:] / s[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :dims]
    return found


def _grid_join(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, width: float, least: float,
               i: int = 0, j: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of a, rows of b) with a product of ``least`` or more, for sequences in grid order;
    ``pa`` and ``pb`` are their places on the grid's dimensions."""
    if not len(a) or not len(b) or (np.maximum(pa.min(0) - pb.max(0), pb.min(0) - pa.max(0)) > width).any():
        return
    if max(len(a), len(b)) <= BLOCK:
        x, y = np.nonzero(a @ b.T >= least)
        yield x + i, y + j
        return
    m, n = (len(a) + 1) // 2, (len(b) + 1) // 2
    for x, at in ((slice(0, m), i), (slice(m, None), i + m)):
        for y, to in ((slice(0, n), j), (slice(n, None), j + n)):
            yield from _grid_join(a[x], b[y], pa[x], pb[y], width, least, at, to)


def _smallest(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row the smallest id reachable over the links (x, y)."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, x, before[y])
        np.minimum.at(low, y, before[x])
        if (low == before).all():
            return low


def near_duplicates(vectors: DataFrame, least: float = 0.98, dims: int = 6) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding,
    label).

    Two vectors are linked if their labels are equal and not null, and their cosine in double
    precision is ``least`` or more. n_links counts the others linked directly, component_id is the
    smallest vec_id reachable, and kept says that this is the vector's own. Vectors that are null,
    zero, or hold null or non-finite components have no links, nor have those of different lengths."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    some = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable)
    distinct = saved(some.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    axes, width = principal_directions(distinct, dims), math.sqrt(2 - 2 * least) + 1e-9

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, rows in batch.groupby(batch.embedding.map(len)):
                yield rows.assign(place=[*(_units(rows.embedding) @ axes[n])], length=n)

    row = "label string, embedding array<double>, id long, copies long"
    typed = distinct.select(F.col("label").cast("string"), F.col("embedding").cast("array<double>"), "id", "copies")
    cells = F.transform("place", lambda p: F.floor(p / width))
    order = ["label", "length", "cells", "id"]
    ordered = typed.mapInPandas(places, row + ", place array<double>, length int").withColumn(
        "cells", cells).repartitionByRange(*order).sortWithinPartitions(*order)

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, kind = 0, None
        for batch in batches:
            at = []
            for key in zip(batch.label, batch.length, strict=True):  # a new kind begins a new interval
                count, kind = (count + 1 if key == kind else -(-count // INTERVAL) * INTERVAL + 1), key
                at.append(count - 1)
            yield batch.assign(position=at)[["label", "length", "id", "copies", "embedding", "place", "position"]]

    placed = saved(ordered.mapInPandas(intervals, row + ", length int, place array<double>, position long").withColumn(
        "interval", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.floor(F.col("position") / INTERVAL)))
    bounds = [f(F.get("place", F.lit(d))).alias(f"{name}{d}") for d in range(dims) for name, f in (("low", F.min), ("high", F.max))]
    boxes = saved(placed.groupBy("label", "length", "interval").agg(*bounds))
    cell = lambda side, more: F.floor(F.col(side) / width) + more
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("low0", -1), cell("high0", 1)))).alias("a")
    right = boxes.withColumn("cell", F.explode(F.sequence(cell("low0", 0), cell("high0", 0)))).alias("b")
    near = F.expr(" AND ".join(["a.interval <= b.interval"] + [
        f"(a.low{d} IS NULL OR (a.low{d} - b.high{d} <= {width} AND b.low{d} - a.high{d} <= {width}))" for d in range(dims)]))
    meetings = saved(left.join(right, ["label", "length", "cell"]).where(near).select(
        F.col("a.interval").alias("first"), F.col("b.interval").alias("second")).distinct())
    asked = meetings.select("first", "second", F.col("first").alias("interval")).union(
        meetings.where("first <> second").select("first", "second", "second"))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        one, two = rows["first"].iloc[0], rows["second"].iloc[0]
        a = rows[rows.interval == one].sort_values("position")
        b = a if one == two else rows[rows.interval == two].sort_values("position")
        found = [*_grid_join(_units(a.embedding), _units(b.embedding), np.stack(a.place), np.stack(b.place), width, least)]
        x, y = (np.concatenate([f[s] for f in found] or [np.zeros(0, int)]) for s in (0, 1))
        ids, copies = a.id.to_numpy(), a.copies.to_numpy()
        if one == two:
            x, y = x[x != y], y[x != y]
            links = np.bincount(x, copies[y], len(a))
        else:
            ids, copies = np.concatenate([ids, b.id]), np.concatenate([copies, b.copies])
            y = y + len(a)
            links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        made = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "low": _smallest(ids, x, y)})
        return made[made.links > 0]

    sequence = placed.select("interval", "position", "id", "copies", "embedding", "place")
    links = saved(sequence.join(asked, "interval").groupBy("first", "second").applyInPandas(
        joined, "id long, links long, low long"))
    classes = components(links.select(F.col("id").alias("a"), F.col("low").alias("b"))).toDF("id", "component")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(classes, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c"))
    return vectors.select("vec_id", "label", "embedding").join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
