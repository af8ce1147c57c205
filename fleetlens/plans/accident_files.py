"""Loading landed versions of the accident files into stored tables.

A run takes all versions that the ledger ``cargas`` doesn't list as ok, in landing order. They are loaded together: each
version's row of an accident is compared with the one before it, which a window per accident finds, whether it comes
from an earlier version of this run or from the store. Accidents (``acidentes``) are kept by id, vehicle counts
(``veiculos``) by id and type, and wait there until their accident arrives. Both are stored by the year of their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from ..sources.daystore import DayStore
from . import accidents

VERSION = ["conjunto", "arquivo", "etag"]
COUNTS = ["inseridos", "alterados", "iguais", "pendentes"]
ACCIDENT, VEHICLES = ["origem_id_externo"], ["origem_id_externo", "tipo_veiculo"]


class LoadFailed(RuntimeError):
    """Some file versions weren't loaded; all others were."""


def _file_year() -> Column:
    year = F.regexp_extract("arquivo", r"ano=(\d{4})", 1).try_cast("int")
    return F.make_date(F.coalesce(year, F.lit(1970)), F.lit(1), F.lit(1)).alias("dia")


def _versions(occurrences: DataFrame, people: DataFrame) -> DataFrame:
    """Every landed version with its place ``ordem`` in landing order, from 1."""
    landed = occurrences.select(F.lit("ocorrencias").alias("conjunto"), "arquivo", "etag", "carregado_em").unionByName(
        people.select(F.lit("pessoas").alias("conjunto"), "arquivo", "etag", "carregado_em")).groupBy(*VERSION).agg(F.min("carregado_em").alias("em"))
    return landed.select(*VERSION, _file_year(), F.row_number().over(Window.orderBy("em", "etag", "arquivo", "conjunto")).alias("ordem"))


def _history(new: DataFrame, stored: DataFrame | None, key: list[str], values: list[str]) -> DataFrame:
    """The rows of ``new`` after those in the store (``ordem`` 0), each with what a version did to its key and whether it is the last."""
    rows = new.select("ordem", "dia", *key, F.struct(*values).alias("v"))
    if stored is not None:
        rows = rows.unionByName(stored.select(F.lit(0).alias("ordem"), "dia", *key, F.struct(*values).alias("v")))
    of_key = Window.partitionBy(*key).orderBy("ordem")
    before = F.lag("v").over(of_key)
    did = F.when(before.isNull(), "inseridos").when(before.eqNullSafe(F.col("v")), "iguais").otherwise("alterados")
    return rows.select("*", did.alias("feito"), F.lead("ordem").over(of_key).isNull().alias("ultima"), F.first("ordem").over(of_key).alias("desde"),
                       F.max("ordem").over(Window.partitionBy(*key)).alias("_latest"))


def _current(history: DataFrame, key: list[str], stored: DataFrame | None) -> tuple[list, DataFrame]:
    """The years whose rows change, and all the rows that they have from now on."""
    changed = history.where("_latest > 0").select("dia").distinct()
    years = [day for day, in changed.collect()]
    return years, history.where(F.col("ultima") & F.col("dia").isin(years)).select("dia", *key, "v.*")


def _pending(vehicles: DataFrame, accident_history: DataFrame, versions: DataFrame) -> DataFrame:
    """How many vehicle counts wait for their accident after each version. Each count begins to wait when it is
    staged, and ends when its accident is there."""
    there = accident_history.where("ultima").select(*ACCIDENT, F.col("desde").alias("accident"))
    staged = vehicles.where("ultima").select(*VEHICLES, "desde").join(there, ACCIDENT, "left")
    steps = staged.select(F.explode(F.array(
        F.struct(F.col("desde").alias("ordem"), F.lit(1).alias("n")),
        F.struct(F.greatest("desde", "accident").alias("ordem"), F.when(F.col("accident").isNotNull(), -1).otherwise(0).alias("n")))).alias("s"))
    per_version = steps.groupBy("s.ordem").agg(F.sum("s.n").alias("n"))
    spine = versions.select("ordem").unionByName(versions.sparkSession.range(1).select(F.lit(0).alias("ordem")))
    return spine.join(per_version, "ordem", "left").select(
        "ordem", F.coalesce(F.sum("n").over(Window.orderBy("ordem")), F.lit(0)).alias("pendentes"))  # one row per version


def load(store: DayStore, occurrences: DataFrame, people: DataFrame) -> DataFrame:
    """Loads the versions that aren't loaded yet. Returns what the ledger has on all versions: conjunto, arquivo, etag,
    status and counts.

    A version replaces stored rows of equal key and deletes none. One that repeats an accident id fails whole, and is
    tried again by the next run. While a run is at work, its versions have the status processando."""
    ledger = store.read("cargas")
    versions = _versions(occurrences, people)
    if ledger is not None:
        versions = versions.join(ledger.where("status = 'ok'"), VERSION, "left_anti")
    versions = saved(versions)
    years = [day for day, in versions.select("dia").distinct().collect()]
    if not years:
        return ledger.drop("dia")

    def noted(rows: DataFrame) -> tuple[list, DataFrame]:
        known = store.read("cargas", years)
        return years, rows if known is None else known.join(rows, VERSION, "left_anti").unionByName(rows)

    store.change(replace={"cargas": noted(versions.select(
        "dia", *VERSION, F.lit("processando").alias("status"), *[F.lit(0).cast("long").alias(c) for c in COUNTS]))})

    def rows_of(table: DataFrame, name: str) -> DataFrame:
        return table.join(versions.where(F.col("conjunto") == name).drop("conjunto"), ["arquivo", "etag"])

    clean = saved(accidents.cleanse(occurrences).select("arquivo", "etag", *accidents.ACCIDENT_COLUMNS))
    clean = rows_of(clean, "ocorrencias")
    failed = saved(clean.groupBy("ordem", *ACCIDENT).count().where("count > 1").select("ordem").distinct())
    values = [c for c in accidents.ACCIDENT_COLUMNS if c not in ACCIDENT]
    stored = {table: store.read(table) for table in ("acidentes", "veiculos")}
    of_accidents = saved(_history(clean.join(failed, "ordem", "left_anti"), stored["acidentes"], ACCIDENT, values))
    counts = accidents.distinct_vehicles(rows_of(people, "pessoas"), ["ordem", "dia"])
    of_vehicles = saved(_history(counts, stored["veiculos"], VEHICLES, ["qtd"]))

    did = of_accidents.select("ordem", "feito").unionByName(of_vehicles.select("ordem", "feito")).groupBy("ordem").agg(
        *[F.count_if(F.col("feito") == c).alias(c) for c in COUNTS[:3]])
    outcome = versions.join(failed.withColumn("status", F.lit("erro")), "ordem", "left").join(did, "ordem", "left").join(
        _pending(of_vehicles, of_accidents, versions), "ordem").select(
        "dia", *VERSION, F.coalesce("status", F.lit("ok")).alias("status"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])
    store.change(replace={"cargas": noted(outcome), "acidentes": _current(of_accidents, ACCIDENT, stored["acidentes"]),
                          "veiculos": _current(of_vehicles, VEHICLES, stored["veiculos"])})
    return store.read("cargas").drop("dia")


def base(store: DayStore) -> DataFrame:
    """The stored accidents with local time dimensions and whether a heavy vehicle was involved."""
    table = store.read("acidentes").select(*accidents.ACCIDENT_COLUMNS)
    return accidents.base(table, accidents.vehicles_per_accident(store.read("veiculos").select(*VEHICLES, "qtd"), table))


def raise_on_failure(report: DataFrame) -> None:
    """Raises ``LoadFailed`` if a version in the ``report`` failed."""
    failed = [f"{r.arquivo} ({r.etag})" for r in report.where("status = 'erro'").collect()]  # one row per version
    if failed:
        raise LoadFailed("accident file versions that repeat an id: " + ", ".join(sorted(failed)))
