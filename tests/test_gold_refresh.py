"""Gold refresh: a failing table keeps its previous version, the others still refresh, and
the run raises only after every table was attempted."""

import tempfile

import pytest

from fleetlens.plans import gold


def test_failed_table_keeps_previous_version_and_run_raises_at_end(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {
        "prf_sleep_profile": lambda: spark.createDataFrame([(2024, "todos", 3)], "ano int, recorte string, n int"),
        "prf_hotspots": lambda: spark.createDataFrame([("SP", "X", 1, False, 1)],
                                                      "uf string, municipio string, mes int, pesado boolean, n int"),
    }
    report = gold.raise_on_failure(gold.refresh(first, target, spark))
    assert sorted((r["tabela"], r["ok"], r["linhas"]) for r in report.collect()) == [
        ("prf_hotspots", True, 1), ("prf_sleep_profile", True, 1)]

    def broken():
        raise ValueError("made-up failure for the test")

    second = {
        "prf_hotspots": broken,
        # repeated key: the key check must refuse this version
        "prf_sleep_profile": lambda: spark.createDataFrame([(2025, "todos", 1), (2025, "todos", 2)],
                                                           "ano int, recorte string, n int"),
    }
    report = gold.refresh(second, target, spark)
    rows = {r["tabela"]: (r["ok"], r["linhas"]) for r in report.collect()}
    assert rows == {"prf_hotspots": (False, None), "prf_sleep_profile": (False, None)}
    with pytest.raises(gold.RefreshFailed) as err:
        gold.raise_on_failure(report)
    assert "prf_hotspots" in str(err.value) and err.value.report.count() == 2
    assert [tuple(r) for r in spark.table("prf_sleep_profile").collect()] == [(2024, "todos", 3)]
    assert spark.table("prf_hotspots").count() == 1
    assert spark.newSession().table("prf_hotspots").count() == 1  # other sessions read the same version
    assert "made-up failure" in str(err.value)

    third = dict(first, prf_hotspots=lambda: spark.createDataFrame(
        [("RJ", "Y", 2, True, 5), ("RJ", "Y", 3, True, 6)], "uf string, municipio string, mes int, pesado boolean, n int"))
    report = gold.raise_on_failure(gold.refresh(third, target, spark))
    assert spark.table("prf_hotspots").count() == 2
