"""Grain checks of published tables: declared keys unique and never null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grain_report(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row: ``tabela``, key values seen more than once, rows with a null key column."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum((F.col("_n") > 1).cast("long")), F.lit(0)).alias("chaves_repetidas"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("chaves_nulas"),
    ).select(F.lit(name).alias("tabela"), "chaves_repetidas", "chaves_nulas")


class GrainError(AssertionError):
    pass


def assert_grain(df: DataFrame, keys: list[str], name: str = "table") -> None:
    row = grain_report(df, keys, name).first()
    if row["chaves_repetidas"] or row["chaves_nulas"]:
        raise GrainError(f"{name}: {row['chaves_repetidas']} repeated keys, {row['chaves_nulas']} null keys on {keys}")
