"""Domain rules as functions that analysts call by name in SQL.

They are SQL functions of the session's catalog, so the optimizer puts their bodies into the query: no Python
runs, and filters on them are planned like any other expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import LOCAL_TZ
from .domain import HEAVY_VEHICLE_TYPES

FUNCTIONS = {
    "fn_nivel_risco(score DOUBLE) RETURNS STRING COMMENT 'Risk level of a fatigue score'":
        "CASE WHEN score IS NULL THEN 'sem_dados' WHEN score < 40 THEN 'baixo' WHEN score < 70 THEN 'medio' WHEN score < 90 THEN 'alto' "
        "ELSE 'critico' END",
    "fn_local(instant TIMESTAMP) RETURNS TIMESTAMP COMMENT 'Local wall-clock time of an instant'":
        f"from_utc_timestamp(instant, '{LOCAL_TZ}')",
    "fn_veiculo_pesado(tipo STRING) RETURNS BOOLEAN COMMENT 'Whether a vehicle type of the accident files is heavy'":
        f"coalesce(lower(tipo) IN ({', '.join(repr(t) for t in HEAVY_VEHICLE_TYPES)}), false)",
}


def register(spark: SparkSession) -> None:
    """Makes fn_nivel_risco, fn_local and fn_veiculo_pesado callable in this session."""
    for head, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURN {body}")


# Each function called on the distinct values of a column, as text.
CALLS = """
SELECT 'fn_nivel_risco' AS funcao, CAST(score_fadiga AS STRING) AS entrada, fn_nivel_risco(score_fadiga) AS saida
FROM (SELECT DISTINCT score_fadiga FROM {readings})
UNION ALL
SELECT 'fn_local', date_format(t, 'yyyy-MM-dd HH:mm:ss'), date_format(fn_local(t), 'yyyy-MM-dd HH:mm:ss')
FROM (SELECT DISTINCT date_trunc('SECOND', realizado_em) AS t FROM {centre_log})
UNION ALL
SELECT 'fn_veiculo_pesado', tipo_veiculo, CAST(fn_veiculo_pesado(tipo_veiculo) AS STRING)
FROM (SELECT DISTINCT tipo_veiculo FROM {people})
"""
