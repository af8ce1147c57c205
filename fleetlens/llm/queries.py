"""The corpus operators as jobs over a folder of tables, each a function of (spark, path).

``path`` holds ``documents``, ``embeddings`` and ``pages`` as ``<name>.parquet``. Tokenizer files are read
from ``tokenizers``, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, centroids, language, lines, manifest, mixing, pagetext, passages, secrets, simhash, topk, urls, vectors

BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by checksum of doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def line_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus, exactly or but for one word."""
    return lines.drop_repeated_lines(_table(spark, path, "documents"))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How often a mix by source weights takes each document, and when in training."""
    return mixing.plan(_table(spark, path, "documents")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, path, "documents"), shingle=3, max_bits=2)


def shared_passages(spark: SparkSession, path: str) -> DataFrame:
    """Documents that repeat long passages of earlier ones, with their text cut accordingly."""
    return passages.shared_passages(_table(spark, path, "documents"))


def vector_groups(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links, group and which one to keep."""
    return vectors.near_duplicates(_table(spark, path, "embeddings"), least=0.98)


def secret_spans(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in each document, plain and encoded."""
    return secrets.secrets(_table(spark, path, "documents"))


def languages(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Language of each document, by a model that never saw the held-out quarter."""
    docs = _table(spark, path, "documents")
    model = language.train(docs.where(~held_out()), language.read_pieces(tokenizer_file(PIECES, tokenizers)))
    return docs.select("doc_id", held_out().alias("held_out"), language.identify(docs, model).alias("l")).select(
        "doc_id", "held_out", "l.*")


def token_digests(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the text they decode to."""
    return bpe.round_trip(_table(spark, path, "documents"), tokenizer_file(BYTE_BPE, tokenizers))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    return topk.top_k(topk.scaled(_table(spark, path, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether each page's URL may be crawled, by ``URL_RULES`` and a list of blocked URLs."""
    return urls.judge(pages, URL_RULES, listed)


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of each page."""
    return pagetext.main_texts(_table(spark, path, "pages"))


def vector_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Each embedding's cluster among 16, after three rounds."""
    return centroids.cluster(_table(spark, path, "embeddings"), k=16, rounds=3)


def document_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Digests and proofs of all documents, and whether they notice that a third of the texts arrive in lower case."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    received = F.when(hit, manifest.lower_cased(F.col("text"))).otherwise(F.col("text"))
    return manifest.manifest(_table(spark, path, "documents"), received)
