"""Road-police accident files: cleansing, upsert by external id, and accident gold tables.

Every landed file version is a set of text rows. The accident table is what loading the
versions in landing order would leave: per id, the row of the last loaded version. That
is one aggregation (``max`` of a struct led by the landing order), not a replay loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import domain, text, time
from ..operators.upsert import latest_per_key

ACCIDENT_COLUMNS = [
    "origem_id_externo", "ocorrido_em", "uf", "municipio", "br", "km", "latitude", "longitude", "causa",
    "tipo_acidente", "gravidade", "qtd_mortos", "qtd_feridos", "qtd_ilesos", "fase_dia",
    "condicao_meteorologica", "tracado_via", "sono",
]

# Severity labels of the files (compared trimmed, lower case, accents removed).
SEVERITY_LABELS = {
    "com vitimas fatais": "com_fatais",
    "com vitimas feridas": "com_feridos",
    "sem vitimas": "sem_vitimas",
}


def local_occurrence(date_text: Column, time_text: Column) -> Column:
    """Local wall-clock timestamp from the file's date (yyyy-mm-dd, dd/mm/yyyy, dd/mm/yy)
    and time (HH:MM:SS, HH:MM or blank = midnight)."""
    d = F.trim(date_text)
    parts = F.split(d, "/")
    year = parts.getItem(2)
    year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso_date = F.when(d.contains("/"), F.concat_ws(
        "-", year, F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(0), 2, "0"))).otherwise(d)
    t = F.trim(time_text)
    t = F.when(text.is_blank(time_text), F.lit("00:00:00")).when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(t)
    return F.try_to_timestamp(F.concat_ws(" ", iso_date, t), F.lit("yyyy-MM-dd HH:mm:ss"))


def severity(label: Column, deaths: Column, injured: Column) -> Column:
    """Severity from the file's label; unusable labels fall back to the casualty counts."""
    key = F.lower(text.strip_accents(F.trim(label)))
    mapped = None
    for k, v in SEVERITY_LABELS.items():
        mapped = F.when(key == k, F.lit(v)) if mapped is None else mapped.when(key == k, F.lit(v))
    inferred = F.when(deaths > 0, F.lit("com_fatais")).when(injured > 0, F.lit("com_feridos")).otherwise(
        F.lit("sem_vitimas"))
    return F.coalesce(mapped, inferred)


def cleanse(rows: DataFrame) -> DataFrame:
    """Typed accident rows of one or more file versions (blank id or date dropped)."""
    r = rows.filter(~text.is_blank(F.col("id")) & ~text.is_blank(F.col("data_inversa")))
    lat = text.decimal_text(F.col("latitude"), 9, 6)
    lon = text.decimal_text(F.col("longitude"), 9, 6)
    outside = (lat < -34) | (lat > 6) | (lon < -74) | (lon > -34)
    deaths = text.int_text(F.col("mortos"))
    injured = text.int_text(F.col("feridos"))
    cause = text.clean_text(F.col("causa_acidente"))
    return r.select(
        F.trim("id").alias("origem_id_externo"),
        time.from_local(local_occurrence(F.col("data_inversa"), F.col("horario"))).alias("ocorrido_em"),
        F.substring(text.clean_text(F.col("uf")), 1, 2).alias("uf"),
        text.clean_text(F.col("municipio")).alias("municipio"),
        text.road_number(F.col("br")).alias("br"),
        text.decimal_text(F.col("km"), 8, 2).alias("km"),
        F.when(outside, F.lit(None)).otherwise(lat).cast("decimal(9,6)").alias("latitude"),
        F.when(outside, F.lit(None)).otherwise(lon).cast("decimal(9,6)").alias("longitude"),
        cause.alias("causa"),
        text.clean_text(F.col("tipo_acidente")).alias("tipo_acidente"),
        severity(F.col("classificacao_acidente"), deaths, injured).alias("gravidade"),
        deaths.alias("qtd_mortos"), injured.alias("qtd_feridos"),
        text.int_text(F.col("ilesos")).alias("qtd_ilesos"),
        text.clean_text(F.col("fase_dia")).alias("fase_dia"),
        text.clean_text(F.col("condicao_metereologica")).alias("condicao_meteorologica"),
        text.clean_text(F.col("tracado_via")).alias("tracado_via"),
        domain.is_sleep_cause(cause).alias("sono"),
        "carregado_em", "etag", "arquivo",
    )


def accidents(prf_rows: DataFrame) -> DataFrame:
    """Accident table after loading every version in landing order (last version wins)."""
    clean = cleanse(prf_rows)
    won = latest_per_key(clean.drop("arquivo"), ["origem_id_externo"], ["carregado_em", "etag"])
    return won.select(*ACCIDENT_COLUMNS)


def last_versions(rows: DataFrame) -> DataFrame:
    """(arquivo, etag) of the last landed version of each file."""
    return rows.groupBy("arquivo").agg(F.max(F.struct("carregado_em", "etag")).alias("_v")).select(
        "arquivo", F.col("_v.etag").alias("etag"), F.col("_v.carregado_em").alias("carregado_em"))


def vehicle_counts(people: DataFrame) -> DataFrame:
    """Distinct vehicles per (accident id, vehicle type) of the last version of each file;
    a key found in several files takes the latest-landed file's count."""
    landed = last_versions(people).withColumnRenamed("carregado_em", "landed")
    per_file = distinct_vehicles(people.join(landed, ["arquivo", "etag"]), ["landed", "etag"])
    return latest_per_key(per_file, ["origem_id_externo", "tipo_veiculo"], ["landed", "etag"]).select(
        "origem_id_externo", "tipo_veiculo", "qtd")


def distinct_vehicles(people: DataFrame, version: list[str]) -> DataFrame:
    """Vehicles per ``version``, accident id and vehicle type; rows without one of the three ids don't count."""
    p = people.filter(~text.is_blank(F.col("id")) & ~text.is_blank(F.col("tipo_veiculo")) & ~text.is_blank(F.col("id_veiculo")))
    return p.groupBy(*version, F.trim("id").alias("origem_id_externo"), F.trim("tipo_veiculo").alias("tipo_veiculo")).agg(
        F.countDistinct(F.trim("id_veiculo")).cast("int").alias("qtd"))


def vehicles_per_accident(counts: DataFrame, accident_table: DataFrame) -> DataFrame:
    """Counts whose accident is loaded (the rest wait in staging until it arrives)."""
    return counts.join(accident_table.select("origem_id_externo"), "origem_id_externo", "left_semi")


def base(accident_table: DataFrame, matched_counts: DataFrame) -> DataFrame:
    """One cleaned row per accident with local time dimensions and the heavy flag."""
    heavy = matched_counts.filter(domain.is_heavy_vehicle(F.col("tipo_veiculo"))).select(
        "origem_id_externo").distinct().withColumn("pesado", F.lit(True))
    a = accident_table.join(heavy, "origem_id_externo", "left")
    local = time.local_ts(F.col("ocorrido_em"))
    return a.select(
        "origem_id_externo", F.to_date(local).alias("dia"), F.trunc(F.to_date(local), "MM").alias("mes"),
        F.year(local).alias("ano"), F.hour(local).alias("hora"),
        F.coalesce("uf", F.lit("ND")).alias("uf"), F.coalesce("municipio", F.lit("NAO INFORMADO")).alias("municipio"),
        F.coalesce("br", F.lit("ND")).alias("br"), "km", F.coalesce("causa", F.lit("Não informada")).alias("causa"),
        "gravidade", "qtd_mortos", "qtd_feridos", "sono", F.coalesce("pesado", F.lit(False)).alias("pesado"),
        "latitude", "longitude",
    )


BASE_COLUMNS = ["origem_id_externo", "dia", "mes", "ano", "hora", "uf", "municipio", "br", "km", "causa",
                "gravidade", "qtd_mortos", "qtd_feridos", "sono", "pesado"]


def _n(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def time_bands(b: DataFrame) -> DataFrame:
    band, order = domain.time_band(F.col("hora"))
    return b.groupBy(band.alias("faixa"), order.alias("ordem"), "uf", "mes", "pesado").agg(
        F.count(F.lit(1)).alias("acidentes"), _n(F.col("sono")).alias("sono"),
        F.sum("qtd_mortos").cast("long").alias("mortos"), F.sum("qtd_feridos").cast("long").alias("feridos"))


def causes_by_month(b: DataFrame) -> DataFrame:
    return b.groupBy("mes", "causa", "uf", "pesado").agg(
        F.count(F.lit(1)).alias("acidentes"), _n(F.col("gravidade") == "com_fatais").alias("fatais"),
        F.sum("qtd_mortos").cast("long").alias("mortos"), F.sum("qtd_feridos").cast("long").alias("feridos"),
        F.bool_or("sono").alias("sono"))


def hotspots(b: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return b.groupBy("uf", "municipio", "mes", "pesado").agg(
        F.count(F.lit(1)).alias("acidentes"), _n(F.col("sono")).alias("sono"),
        _n(F.col("gravidade") == "com_fatais").alias("fatais"), F.sum("qtd_mortos").cast("long").alias("mortos"),
        F.coalesce(F.sum(F.when(located, F.col("latitude"))), F.lit(0)).cast("decimal(20,6)").alias("soma_lat"),
        F.coalesce(F.sum(F.when(located, F.col("longitude"))), F.lit(0)).cast("decimal(20,6)").alias("soma_lon"),
        _n(located).alias("pontos"))


def road_segments(b: DataFrame, band_km: int = 50) -> DataFrame:
    return b.groupBy("br", "uf", domain.km_band(F.col("km"), band_km).alias("faixa_km"), "mes").agg(
        F.count(F.lit(1)).alias("acidentes"), _n(F.col("gravidade") == "com_fatais").alias("fatais"),
        F.sum("qtd_mortos").cast("long").alias("mortos"), _n(F.col("sono")).alias("sono"),
        _n(F.col("pesado")).alias("pesados"), _n(F.col("pesado") & F.col("sono")).alias("pesados_sono"),
        F.sum(F.when(F.col("pesado"), F.col("qtd_mortos"))).cast("long").alias("mortos_pesados"))


def sleep_profile(b: DataFrame) -> DataFrame:
    """Severity per year for overlapping slices (a row counts in every slice it meets)."""
    slices = F.filter(F.array(
        F.struct(F.lit("todos").alias("r"), F.lit(True).alias("ok")),
        F.struct(F.lit("sono").alias("r"), F.col("sono").alias("ok")),
        F.struct(F.lit("pesados").alias("r"), F.col("pesado").alias("ok")),
        F.struct(F.lit("pesados_sono").alias("r"), (F.col("pesado") & F.col("sono")).alias("ok")),
    ), lambda s: s["ok"])
    e = b.select("ano", "gravidade", "qtd_mortos", F.explode(slices).alias("s"))
    return e.groupBy("ano", F.col("s.r").alias("recorte")).agg(
        F.count(F.lit(1)).alias("acidentes"), _n(F.col("gravidade") == "sem_vitimas").alias("sem_vitimas"),
        _n(F.col("gravidade") == "com_feridos").alias("com_feridos"),
        _n(F.col("gravidade") == "com_fatais").alias("com_fatais"), F.sum("qtd_mortos").cast("long").alias("mortos"))


# The published tables, each made from the base rows.
GOLD = {"prf_time_bands": time_bands, "prf_causes_by_month": causes_by_month, "prf_hotspots": hotspots,
        "prf_road_segments": road_segments, "prf_sleep_profile": sleep_profile}


def _file_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("conjunto", F.regexp_extract("arquivo", r"conjunto=([^/]+)", 1)).withColumn(
        "ano", F.regexp_extract("arquivo", r"ano=(\d+)", 1).try_cast("int"))


def load_ledger(accident_rows: DataFrame, people: DataFrame) -> DataFrame:
    """One outcome per landed (arquivo, etag) with rows read and rows usable."""
    occ = accident_rows.groupBy("arquivo", "etag").agg(
        F.count(F.lit(1)).alias("linhas"),
        _n(~text.is_blank(F.col("id")) & ~text.is_blank(F.col("data_inversa"))).alias("validas"))
    usable = ~text.is_blank(F.col("id")) & ~text.is_blank(F.col("tipo_veiculo")) & ~text.is_blank(F.col("id_veiculo"))
    ppl = people.groupBy("arquivo", "etag").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct(F.when(usable, F.struct(F.trim("id"), F.trim("tipo_veiculo")))).alias("validas"))
    both = occ.unionByName(ppl)
    both = both.groupBy("arquivo", "etag").agg(F.sum("linhas").alias("linhas"), F.sum("validas").alias("validas"))
    return _file_parts(both).select("arquivo", "etag", "conjunto", "ano", F.lit("ok").alias("status"),
                                    F.col("linhas").cast("long"), F.col("validas").cast("long"))


def changed_files(accident_rows: DataFrame, people: DataFrame) -> DataFrame:
    """Per file, whether each landed version differs from the version landed before it."""
    versions = accident_rows.select("arquivo", "etag", "carregado_em").unionByName(
        people.select("arquivo", "etag", "carregado_em")).groupBy("arquivo", "etag").agg(
        F.min("carregado_em").alias("carregado_em"))
    w = Window.partitionBy("arquivo").orderBy("carregado_em", "etag")
    prev = F.lag("etag").over(w)
    return versions.select("arquivo", "etag", prev.alias("anterior")).withColumn(
        "mudou", F.col("anterior").isNull() | (F.col("anterior") != F.col("etag")))


def recent_years(accident_rows: DataFrame, n: int = 5) -> DataFrame:
    """Rows per (year, file version) of the ``n`` most recent file years."""
    files = _file_parts(accident_rows).groupBy("ano", "arquivo", "etag").agg(F.count(F.lit(1)).alias("linhas"))
    years = files.select("ano").distinct().orderBy(F.col("ano").desc()).limit(n)
    return files.join(years, "ano", "left_semi").select("ano", "arquivo", "etag", "linhas")


# Files of the five most recent accident years stated in plain SQL over the raw accident rows.
RECENT_YEARS_SQL = """
WITH f AS (
  SELECT CAST(regexp_extract(arquivo, 'ano=(\\d+)', 1) AS INTEGER) AS ano, arquivo, etag, COUNT(*) AS linhas
  FROM prf_accidents GROUP BY ALL
), y AS (SELECT DISTINCT ano FROM f ORDER BY ano DESC LIMIT 5)
SELECT f.ano, f.arquivo, f.etag, f.linhas FROM f JOIN y USING (ano)
"""


# File versions whose etag changed from the version loaded before, in plain SQL over the raw rows.
CHANGED_FILES_SQL = """
WITH v AS (
  SELECT arquivo, etag, MIN(carregado_em) AS carregado_em FROM (
    SELECT arquivo, etag, carregado_em FROM prf_accidents
    UNION ALL SELECT arquivo, etag, carregado_em FROM prf_people) GROUP BY ALL
)
SELECT arquivo, etag, LAG(etag) OVER (PARTITION BY arquivo ORDER BY carregado_em, etag) AS anterior,
       COALESCE(LAG(etag) OVER (PARTITION BY arquivo ORDER BY carregado_em, etag) <> etag, TRUE) AS mudou
FROM v
"""
