"""Line dedup over a whole corpus: of equal and nearly equal lines only the earliest stays.

Lines are compared as sequences of words. Two lines are near copies if inserting, deleting or
replacing one word turns one into the other. They are found by their deletion neighbourhoods:
each line emits a hashed key for every variant with one word left out, and near copies have a
variant in common (after a replacement), or one equals a variant of the other (after an
insertion). Lines that share a key are not paired with each other but with the earliest line of that
key; as all that share one variant at one position are within the bound of each other, no near copy
is lost.

Two measures keep the number of variants low, and neither loses a match. Equal lines are
merged first. Then a line emits variants only if some other line starts or ends with
the same half of its words, as any line within one word of it does.

Only built-in functions run here, and a variant's key takes constant time: it combines running
XORs of word hashes to the left and to the right of the word left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import saved

def _tidy_lines(text: Column) -> Column:
    """The lines of a text with single spaces between words. Few texts need a pass for that."""
    odd = text.contains("  ")
    for space in "\t\v\f\r":
        odd |= text.contains(space)
    single = F.when(odd, F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(text)
    return F.split(single, "\n")


def _row() -> Column:
    """What tells documents apart, should they share a doc_id."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc, at, line, halves) of every line with a word: where it stands, its hash and, from
    ``min_words`` words on, its half keys. ``doc`` orders documents by doc_id."""
    doc = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), _row().alias("row"))
    lines = docs.select(doc.alias("doc"), F.posexplode(_tidy_lines(F.col("text"))).alias("at", "text")).select(
        "doc", "at", F.trim("text").alias("text")).where("text <> ''")
    words = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))) + 1
    return lines.withColumn("words", words).select(
        "doc", "at", F.xxhash64("text").alias("line"),
        F.when(F.col("words") >= min_words, _half_keys(F.col("text"), F.col("words"))).alias("halves"))


def _half_keys(text: Column, words: Column) -> Column:
    """Hashes of the first and last half of a line, as they are for it and for a line with one
    word more or less."""
    def keys(half: Column) -> Column:
        return F.array(F.xxhash64(F.lit("start"), F.call_function("substring_index", text, F.lit(" "), half)),
                       F.xxhash64(F.lit("end"), F.call_function("substring_index", text, F.lit(" "), -half)))

    half = F.floor(words / 2).cast("int")
    return F.when(words % 2 == 1, keys(half)).otherwise(F.concat(keys(half), keys(half - 1)))


def _masks(positions: DataFrame) -> DataFrame:
    """(row, n, mask) from (row, at): how many lines of a document are meant, and a byte for each line
    up to the last of them, 1 if it is meant. That tells any line's lot in constant time."""
    lists = saved(positions.groupBy("row").agg(F.array_sort(F.collect_set("at")).alias("at")))
    gaps = F.transform("at", lambda at, k: F.repeat(F.lit("0"), at - F.coalesce(F.get("at", k - 1), F.lit(-1)) - 1))
    return lists.select("row", F.size("at").alias("n"), F.concat(F.array_join(gaps, "1"), F.lit("1")).cast("binary").alias("mask"))


def _meant(i: Column) -> Column:
    return F.substring(F.col("mask"), i + 1, 1) == F.lit(b"1")


def within_one_word(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced word at most turns array ``a`` into ``b``."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    same = F.zip_with(short, F.slice(long, 1, F.size(short)), lambda x, y: x == y)
    at = F.array_position(same, False).cast("int")  # the first word that differs, 0 if none does
    rest = F.size(long) - at
    return (F.size(long) - F.size(short) <= 1) & (
        (at == 0) | (F.slice(long, at + 1, rest) == F.slice(short, at + 1 - (F.size(long) - F.size(short)), rest)))


def _with_earliest(variants: DataFrame, others: DataFrame, *on: str) -> DataFrame:
    """(line, earlier): each variant's line with the earliest line that has an equal one among ``others``."""
    earliest = others.groupBy(*on).agg(F.min(F.struct("first", "line")).alias("e"))
    return variants.join(earliest, list(on)).where("e.first < first").select("line", F.col("e.line").alias("earlier"))


def near_copies(lines: DataFrame) -> DataFrame:
    """(line, earlier) pairs, for each line that has an earlier near copy at least one such pair.

    ``lines`` has distinct lines: line (an id), first (where it stands first) and words."""
    upto, all_ = Window.partitionBy("line").orderBy("i"), Window.partitionBy("line")
    left, right = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    words = lines.select("line", "first", F.posexplode("words").alias("i", "word"))
    # words before i keep their place, words after i move up by one
    left_out = words.select("line", "first", "i", F.bit_xor(left).over(upto).bitwiseXOR(left).bitwiseXOR(
        F.bit_xor(right).over(upto)).bitwiseXOR(F.bit_xor(right).over(all_)).alias("key"))
    whole = words.groupBy("line").agg(F.first("first").alias("first"), F.lit(-1).alias("i"), F.bit_xor(left).alias("key"))
    variants = saved(left_out.unionByName(whole))
    shared = variants.groupBy("key").count().where("count > 1").select("key")
    variants = saved(variants.join(shared, "key"))
    # Three joins on equality, so that a line of one repeated word, whose variants all have one key, stays linear.
    whole, left_out = variants.where("i = -1"), variants.where("i >= 0")
    met = _with_earliest(left_out, left_out, "key", "i").unionByName(
        _with_earliest(left_out, whole, "key")).unionByName(_with_earliest(whole, left_out, "key")).distinct()
    texts = lines.select("line", "words")
    return met.join(texts, "line").join(texts.toDF("earlier", "other"), "earlier").where(
        within_one_word(F.col("words"), F.col("other"))).select("line", "earlier")


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``lines_dropped`` (int) added.

    A line is dropped if an equal line, or for lines of ``min_words`` words or more a near copy of
    at least that length, stands earlier: in a document with a smaller doc_id or higher up in the
    same one. (With five words, one different word leaves a similarity of 0.8.) Lines are equal if
    their words are; lines without words stay. Documents without doc_id come last; rows that repeat
    a document are treated alike; null and empty texts stay as they are."""
    lines = saved(_lines(docs, min_words))
    distinct = lines.groupBy("line").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("times"))
    half = lines.select("line", F.explode("halves").alias("half"))
    met = half.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("half")
    asked = distinct.join(half.join(met, "half").select("line").distinct(), "line").select("line", "first")
    copies = near_copies(_texts(docs, asked)).select("line", F.lit(True).alias("copy")).distinct()
    # a table of its own, so that the occurrences of a very frequent line can be split over tasks
    fate = saved(distinct.join(copies, "line", "left").where("times > 1 OR copy").select("line", "first", "copy"))
    dropped = lines.join(fate, "line").where(F.col("copy") | (F.struct("doc", "at") > F.col("first"))).select("doc.row", "at")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~_meant(i))
    text = F.when(F.col("n").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    packed = docs.select(_row().alias("row"), F.struct("*").alias("doc"))  # names in docs can't clash
    return packed.join(_masks(dropped), "row", "left").select(F.col("doc").withField("text", text).withField(
        "lines_dropped", F.coalesce("n", F.lit(0))).alias("doc")).select("doc.*")


def _texts(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """(line, first, words) of the lines in ``asked`` (line, first), read where they stand first."""
    asked = saved(asked)
    found = docs.select(_row().alias("row"), _tidy_lines(F.col("text")).alias("lines")).join(
        _masks(asked.select("first.doc.row", "first.at")), "row")
    texts = found.select(F.explode(F.filter("lines", lambda line, i: _meant(i))).alias("text")).select(F.trim("text").alias("text"))
    words = texts.groupBy(F.xxhash64("text").alias("line")).agg(F.first("text").alias("text"))
    return saved(words.join(asked, "line").select("line", "first", F.split("text", " ").alias("words")))
