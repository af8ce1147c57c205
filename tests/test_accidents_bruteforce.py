"""Accident loading against a plain-Python statement of the cleansing and upsert rules,
over whole raw tables (one regular folder and one with nulls, repeats and broken rows)."""

import datetime as dt
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from fleetlens import queries as q

LOCAL = ZoneInfo("America/Sao_Paulo")
BLANKS = {"", "NA", "N/A", "(null)", "null"}
SEVERITY = {"com vitimas fatais": "com_fatais", "com vitimas feridas": "com_feridos", "sem vitimas": "sem_vitimas"}


def blank(v):
    return v is None or v.strip() in BLANKS


def text(v):
    return None if blank(v) else v.strip()


def when(date_text, time_text):
    d = date_text.strip()
    day = None
    for fmt in ("%Y-%m-%d", "%d/%m/%Y", "%d/%m/%y"):
        try:
            day = dt.datetime.strptime(d, fmt).date()
            if fmt == "%d/%m/%Y" and len(d.split("/")[-1]) != 4:
                day = None
                continue
            break
        except ValueError:
            continue
    if day is None:
        return None
    t = "00:00:00" if blank(time_text) else time_text.strip()
    if re.fullmatch(r"\d{1,2}:\d{2}", t):
        t += ":00"
    try:
        clock = dt.datetime.strptime(t, "%H:%M:%S").time()
    except ValueError:
        return None
    local = dt.datetime.combine(day, clock).replace(tzinfo=LOCAL)
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def number(v, scale):
    if blank(v):
        return None
    s = v.strip()
    s = s.replace(".", "").replace(",", ".") if "." in s and "," in s else s.replace(",", ".")
    try:
        x = Decimal(s)
    except InvalidOperation:
        return None
    if not x.is_finite():
        return None
    return x.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def count(v):
    x = number(v, 6)
    return 0 if x is None else int(x)


def road(v):
    if blank(v):
        return None
    digits = re.sub(r"\D", "", v)
    if digits == "":
        return None
    return digits.lstrip("0") or "0"


def severity(label, deaths, injured):
    if not blank(label):
        key = "".join(c for c in unicodedata.normalize("NFD", label.strip().lower()) if not unicodedata.combining(c))
        if key in SEVERITY:
            return SEVERITY[key]
    return "com_fatais" if deaths > 0 else "com_feridos" if injured > 0 else "sem_vitimas"


def cleanse(r):
    lat, lon = number(r["latitude"], 6), number(r["longitude"], 6)
    outside_lat = None if lat is None else not -34 <= lat <= 6
    outside_lon = None if lon is None else not -74 <= lon <= -34
    if outside_lat is True or outside_lon is True:
        lat = lon = None
    uf = text(r["uf"])
    deaths, injured = count(r["mortos"]), count(r["feridos"])
    causa = text(r["causa_acidente"])
    return {
        "origem_id_externo": r["id"].strip(), "ocorrido_em": when(r["data_inversa"], r["horario"]),
        "uf": None if uf is None else uf[:2], "municipio": text(r["municipio"]), "br": road(r["br"]),
        "km": number(r["km"], 2), "latitude": lat, "longitude": lon, "causa": causa,
        "tipo_acidente": text(r["tipo_acidente"]),
        "gravidade": severity(r["classificacao_acidente"], deaths, injured),
        "qtd_mortos": deaths, "qtd_feridos": injured, "qtd_ilesos": count(r["ilesos"]),
        "fase_dia": text(r["fase_dia"]), "condicao_meteorologica": text(r["condicao_metereologica"]),
        "tracado_via": text(r["tracado_via"]),
        "sono": bool(causa and re.search("dormindo|sono|fadiga|cansa", causa, re.I)),
    }


def expected(folder):
    raw = pq.read_table(os.path.join(folder, "prf_accidents.parquet")).to_pylist()
    raw = [r for r in raw if not blank(r["id"]) and not blank(r["data_inversa"])]
    raw.sort(key=lambda r: (r["carregado_em"], r["etag"] or ""))
    winners = {}
    for r in raw:
        winners.setdefault(r["id"].strip(), []).append(r)
    out = {}
    for key, versions in winners.items():
        last = versions[-1]
        same = [cleanse(v) for v in versions if (v["carregado_em"], v["etag"], v["arquivo"]) ==
                (last["carregado_em"], last["etag"], last["arquivo"])]
        out[key] = same
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_loaded_accidents_match_the_rules(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = expected(folder)
    assert len(want) > 10
    got = {r["origem_id_externo"]: r.asDict() for r in q.load_prf_accidents(spark, folder).collect()}
    assert got.keys() == want.keys()
    wrong = [(k, got[k]) for k, options in want.items() if got[k] not in options]
    assert wrong == []
