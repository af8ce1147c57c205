"""A Merkle tree over a table: a digest that vouches for all its rows, and for each row a proof that it is in there.

Rows are leaves. In each group (a language), every eight neighbours get a parent, whose digest covers theirs, and so
on up to a single node; the groups' last nodes make up one more such tree.

The tree is built by time-forward processing. A node is labelled by height, group and number, so parents come
after their children. Each node sends its digest to its parent's label through a queue in the order of labels: the
messages are sorted by label on disk, by Spark's shuffle. One pass up through the labels thus gives all digests, and one
pass back down hands each node the siblings on its way to the root, which are the proof.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import saved

ARITY = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _no_steps() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the text, nulls as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``number`` (from 0) in the order of their ``group`` and its size ``n``. Groups of any
    size are spread over tasks: a row's number is its place in its task plus the rows that earlier tasks hold."""
    placed = saved(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")))
    held = placed.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    of_group = Window.partitionBy("group")
    before = F.sum("held").over(of_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("group", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(of_group).alias("n"))
    return placed.join(starts, ["group", "task"]).withColumn("number", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _parents(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes above: each takes the messages of its children, in their order. A group's single node has no
    parent but itself."""
    sent = nodes.groupBy("group", F.expr(f"number DIV {ARITY}").alias("number")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("number").alias("place"), "digest", *kept))).alias("children"), F.first("n").alias("below"))
    joined = F.array_join("children.digest", "")
    return sent.withColumn("digest", F.when(F.col("below") > 1, F.sha2(joined, 256)).otherwise(joined)).withColumn(
        "n", F.expr(f"(below + {ARITY - 1}) DIV {ARITY}"))


def _tree(rows: DataFrame, order: list[str], kept: list[str]) -> tuple[DataFrame, DataFrame]:
    """(families, tops) of the tree over each group of ``rows``. ``families`` has a row for each parent of leaves:
    group, children, below (leaves in the group) and steps (the siblings of the parent and of all nodes above it).
    ``tops`` has the digest of each group."""
    leaves = _numbered(rows, order)
    heights = [saved(_parents(leaves, kept))]
    left = heights[0].agg(F.max("n")).first()[0] or 1
    while left > 1:
        heights.append(saved(_parents(heights[-1].where("n > 1"), [])))
        left = -(-left // ARITY)
    tops = heights[0].where("n = 1").select("group", "digest")
    for height in heights[1:]:
        tops = tops.unionByName(height.where("n = 1").select("group", "digest"))
    above = heights[-1].withColumn("steps", _no_steps())
    for height in reversed(heights[:-1]):
        down = above.select("group", F.col("steps").alias("further"), F.explode("children").alias("child"), "children").select(
            "group", F.col("child.place").alias("number"), F.concat(F.array(_siblings("child", "children")), "further").alias("steps"))
        above = height.join(down, ["group", "number"], "left").withColumn("steps", F.coalesce("steps", _no_steps()))
    return above.select("group", "children", "below", "steps"), tops


def _siblings(child: str, children: str) -> Column:
    """The digests of a family before and after one of its children."""
    place, family = F.col(f"{child}.place"), F.col(children)
    side = lambda inside: F.array_join(F.transform(F.filter(family, inside), lambda c: c["digest"]), "")
    return F.struct(side(lambda c: c["place"] < place).alias("before"), side(lambda c: c["place"] > place).alias("after"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (the digest of its language), root (of all documents),
    proof_sha256 (digest of its proof), folded_root (what the text ``received`` and the proof lead to) and verified
    (whether that is the root). ``received`` is a column over ``docs``, by default the text itself.

    Leaves are in the order of doc_id; rows that share one, nulls included, follow each other by digest, and
    repeated rows are leaves of their own. Documents without a language form a group, which comes first. A lone leaf
    or group is passed on as it is. An empty table gives no rows. Texts are read once and never shuffled; a
    language may hold any share of the rows. Columns beyond the five that a leaf covers don't matter."""
    own = [F.col(c) for c in FIELDS]
    group = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # sorts as lang does, null first
    changed = leaf_digest(*own[:-1], received if received is not None else F.col("text"))
    leaves = saved(docs.select(group.alias("group"), "doc_id", leaf_digest(*own).alias("digest"), changed.alias("changed")).withColumn(
        "changed", F.when(F.col("changed") != F.col("digest"), F.col("changed"))))
    families, subroots = _tree(leaves, ["doc_id", "digest"], ["doc_id", "changed"])
    subroots = saved(subroots)
    groups, roots = _tree(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), ["name"], ["name"])
    root = roots.first()
    of_group = groups.select(F.explode("children").alias("child"), "children", "below", "steps").select(
        F.col("child.name").alias("group"), F.col("child.digest").alias("subroot"), F.lit(root and root["digest"]).alias("root"),
        F.concat(_own_step("child", "children", "below"), "steps").alias("to_root"))
    rows = families.join(of_group, "group").select("*", F.explode("children").alias("own")).select(
        "own.doc_id", F.col("own.digest").alias("leaf"), "own.changed", "subroot", "root",
        F.concat(_own_step("own", "children", "below"), "steps", "to_root").alias("proof"))
    proof = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                       folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def _own_step(child: str, children: str, below: str) -> Column:
    return F.when(F.col(below) > 1, F.array(_siblings(child, children))).otherwise(_no_steps())


def lower_cased(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
