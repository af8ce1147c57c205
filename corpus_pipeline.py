"""Documents to training tokens: five stages, each of which works on what the one before it kept.

Every stage takes (spark, docs, path) and returns a DataFrame; ``run`` writes each result to the shared
folder and reads it again for the next. All but the last keep the columns of ``docs``. Files are read back
in any order, so the source mix adds each document's place in training, and the tokens keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, language, lines, mixing, simhash
from fleetlens.llm.queries import BYTE_BPE, PIECES, held_out, tokenizer_file
from fleetlens.llm.store import saved

POSITION = "training_position"  # from 0 to 1


def known_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drops documents in which no language can be told: those without a text or a letter. A corpus that has
    letters but no labels to learn from raises an error, as it would lose everything."""
    model = language.train(docs.where(~held_out()), language.read_pieces(tokenizer_file(PIECES)))
    if not model["languages"] and docs.where(F.col("text").rlike(r"\p{L}")).limit(1).count():
        raise ValueError("no document has both a text and a lang, so there is nothing to learn languages from")
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(docs, model).alias("found"))
    return found.where(found.found.lang_pred != language.UNDETERMINED).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cuts lines that stand earlier in the corpus. ``n_chars`` is left as it was delivered."""
    return lines.drop_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def in_training_order(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Takes each source by its weight, and puts documents in the order of the curriculum."""
    return mixing.mixed(docs, position=POSITION)


def as_tokens(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The token ids of each document, in training order: by training_position, then doc_id."""
    ordered = mixing.in_order(docs.select("doc_id", "source", "text", POSITION), POSITION, "doc_id")
    return bpe.encode(ordered, tokenizer_file(BYTE_BPE)).select("doc_id", "source", POSITION, "ids")


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_duplicates),
    ("source mix", in_training_order),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """The tokens of ``documents`` in the folder ``path``."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, path))
    return docs
