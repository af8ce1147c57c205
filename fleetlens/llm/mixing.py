"""Mixing sources to target weights along a curriculum that changes over training time.

A source's weight runs linearly from a start to an end value while training goes from 0 to 1.
Its mean weight sets its share of all words; integrating the weight gives the words demanded
up to any time, and inverting that integral gives each document the time at which the words
taken before it are used up. Sorted by that time, documents come in training order.

Only built-in functions run here. Running word counts are taken per source and hash bucket, with a
small table of bucket totals, so no source has to pass through one task; one row per source,
not per document, is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.scan import running_sum
from .store import saved

# Weights at the start and the end of training for sources in code-point order, repeating:
# their means are 1, 2 and 3.
CURRICULUM = ((1.0, 1.0), (1.0, 3.0), (4.0, 2.0))


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3) -> DataFrame:
    """Adds number, start, end and target to one row per source (source, source_size).

    Sources share the sum of all sizes by mean weight, but none gets more than ``max_repeats``
    times its size; what is left over goes to the others by weight until no target is above.
    Sources are ordered by code point, null last. A source of size 0 has target 0."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.get(F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in curriculum]),
                 (F.col("number") - 1) % len(curriculum))
    s = sizes.withColumn("number", number).withColumn("_turn", turn).select(*sizes.columns, "number", "_turn.*")
    s = s.withColumn("_w", (F.col("start") + F.col("end")) / 2).withColumn(
        "_cap", (F.col("source_size") * max_repeats).cast("double"))
    everyone = Window.partitionBy()
    fullest = Window.orderBy(F.col("_cap") / F.col("_w"), "number")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # words per unit of weight if this source and all that fill up later share what is left
    s = s.withColumn("_level", (F.sum("source_size").over(everyone) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                     / F.sum("_w").over(after))
    s = s.withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_w"))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everyone)
    return s.withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(level * F.col("_w"))).drop(
        "_w", "_cap", "_level", "_full")


def training_time(share: Column, start: Column, end: Column) -> Column:
    """The time from 0 to 1 by which a source has handed out ``share`` of its words, its weight
    running from ``start`` to ``end``."""
    used = share * (start + end)
    return F.coalesce(used / F.nullif(start + F.sqrt(start * start + (end - start) * used), F.lit(0.0)), F.lit(0.0))


def plan(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, source, size in words,
    source_size, target, taken (words the mix takes, repeats counted) and positions, the
    training times of each copy that is taken, in order.

    All documents of a source are taken as often as its target holds its whole size. The rest is
    filled with documents in an order drawn from doc_id, until one is too long, and what then is
    left with the shorter ones among those that follow. Null
    texts and sources count as size 0 and as a source of their own; nothing depends on chance."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), curriculum, max_repeats)
    s = sources.withColumnRenamed("source", "_source")
    d = sized.join(s, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "_draw", F.xxhash64("doc_id"))
    d = d.withColumn("_passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    d = d.withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
    d = d.withColumn("_bucket", F.shiftright("_draw", 54))
    draw = (["number"], F.col("_bucket"), ["_draw", "doc_id", "size"])
    d = running_sum(d, *draw, F.col("size"), "_upto")
    first, source = F.col("_upto") <= F.col("_rest"), Window.partitionBy("number")
    # what the first pass leaves of a source's rest, told to each of its buckets
    room = d.groupBy("number", "_bucket").agg(F.max("_rest").alias("r"), F.max(F.when(first, F.col("_upto"))).alias("u")).select(
        "number", "_bucket", (F.max("r").over(source) - F.coalesce(F.max("u").over(source), F.lit(0))).alias("_room"))
    d = d.join(room, ["number", "_bucket"]).withColumn("_small", ~first & (F.col("size") <= F.col("_room")))
    d = running_sum(d, *draw, F.when(F.col("_small"), F.col("size")).otherwise(0), "_filled")
    fills = F.col("_small") & (F.col("_filled") - F.col("size") / 2 < F.col("_room"))
    d = d.withColumn("_copies", (F.col("_passes") + (first | fills).cast("long")).cast("int")).withColumn(
        "_before", F.when(fills, F.col("_rest") - F.col("_room") + F.col("_filled")).otherwise(F.col("_upto")) - F.col("size"))
    copies = F.when(F.col("_copies") > 0, F.sequence(F.lit(0), F.col("_copies") - 1)).otherwise(
        F.array().cast("array<int>"))
    positions = F.transform(copies, lambda i: training_time(
        F.least((i * F.col("source_size") + F.col("_before")) / F.col("target"), F.lit(1.0)), F.col("start"), F.col("end")))
    return d.select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_copies") * F.col("size")).alias("taken"), positions.alias("positions"))


def mixed(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3, position: str | None = None) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``; a document taken
    several times is there as many times. Rows that share a doc_id (or lack one) are taken alike.

    Tables that are written and read again come back in any order. ``position`` names a column to add
    with each copy's training time, by which ``in_order`` restores it."""
    times = plan(docs, curriculum, max_repeats).groupBy(F.col("doc_id").alias("_id")).agg(
        F.min("positions").alias("_positions")).where(F.size("_positions") > 0)
    packed = docs.select(F.col("doc_id").alias("_key"), F.struct("*").alias("doc"))  # names in docs can't clash
    taken = packed.join(times, F.col("_key").eqNullSafe(F.col("_id"))).select("doc", F.explode("_positions").alias("_position"))
    return in_order(taken, "_position", "doc.doc_id").select("doc.*", *([F.col("_position").alias(position)] if position else []))


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` sorted by ``columns`` over all partitions."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
