"""The accident file load against a plain loop over versions, and vehicle counts against a plain count."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens import queries as q
from fleetlens import session
from fleetlens.plans import accident_files as files
from fleetlens.plans import accidents
from fleetlens.sources import DayStore, Tables

BLANK = {"", "NA", "N/A", "(null)", "null"}


def _usable(*texts):
    return all(t is not None and t.strip(" ") not in BLANK for t in texts)


@pytest.fixture(scope="module")
def landed(spark, small):
    """The given files, and a made-up version that repeats an id and one that corrects a row."""
    t = Tables(spark, small)
    one = t.prf_accidents.where("id IS NOT NULL AND trim(id) <> ''").orderBy("carregado_em", "id").limit(1)
    late = F.lit("2030-01-01").cast("timestamp")
    broken = one.unionByName(one.withColumn("municipio", F.lit("Outra"))).withColumn("etag", F.lit("broken")).withColumn("carregado_em", late)
    mended = one.withColumn("municipio", F.lit("Outra")).withColumn("etag", F.lit("mended")).withColumn("carregado_em", late)
    return t.prf_accidents.unionByName(broken).unionByName(mended), t.prf_people


def _by_hand(occurrences, people):
    clean, counts, order = defaultdict(list), defaultdict(lambda: defaultdict(set)), defaultdict(list)
    for name, rows in (("ocorrencias", occurrences), ("pessoas", people)):
        for r in rows.select("arquivo", "etag", "carregado_em").distinct().collect():
            order[name, r.arquivo, r.etag].append(r.carregado_em)
    for r in accidents.cleanse(occurrences).collect():
        clean["ocorrencias", r.arquivo, r.etag].append((r.origem_id_externo, tuple(r[c] for c in accidents.ACCIDENT_COLUMNS[1:])))
    for r in people.collect():
        if _usable(r.id, r.tipo_veiculo, r.id_veiculo):
            counts["pessoas", r.arquivo, r.etag][r.id.strip(" "), r.tipo_veiculo.strip(" ")].add(r.id_veiculo.strip(" "))
    known, staged, report = {}, {}, {}
    for version in sorted(order, key=lambda v: (min(order[v]), v[2], v[1], v[0])):
        store = known if version[0] == "ocorrencias" else staged
        rows = clean[version] if store is known else [(k, len(v)) for k, v in counts[version].items()]
        ok = len({k for k, _ in rows}) == len(rows)
        did = [0, 0, 0]
        for key, value in rows if ok else []:
            did[0 if key not in store else 2 if store[key] == value else 1] += 1
            store[key] = value
        report[version] = ("ok" if ok else "erro", *did, sum(key[0] not in known for key in staged))
    return report, known, staged


def test_load_agrees_with_a_loop_over_versions(spark, landed):
    occurrences, people = landed
    expected, known, staged = _by_hand(occurrences, people)
    store = DayStore(spark, session.shared_path(spark, "accidents"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in files.load(store, occurrences, people).select(*files.VERSION, "status", *files.COUNTS).collect()}
    assert got == expected
    assert [s[0] for v, s in got.items() if v[2] == "broken"] == ["erro"]
    assert {r.origem_id_externo: tuple(r[c] for c in accidents.ACCIDENT_COLUMNS[1:]) for r in store.read("acidentes").collect()} == known
    assert {(r.origem_id_externo, r.tipo_veiculo): r.qtd for r in store.read("veiculos").collect()} == staged
    with pytest.raises(files.LoadFailed, match="broken"):
        files.raise_on_failure(store.read("cargas"))


def test_loads_in_two_runs_end_alike(spark, landed):
    occurrences, people = landed
    expected, known, _ = _by_hand(occurrences, people)
    store = DayStore(spark, session.shared_path(spark, "accidents"))
    earlier = occurrences.groupBy("arquivo").agg(F.min_by("etag", "carregado_em").alias("etag"))
    files.load(store, occurrences.join(earlier, ["arquivo", "etag"], "left_semi"), people.limit(0))
    before = store.read("cargas").where("status = 'ok'").collect()
    files.load(store, occurrences, people)
    assert set(before) <= set(store.read("cargas").collect())  # loaded versions are skipped
    assert {r.origem_id_externo: tuple(r[c] for c in accidents.ACCIDENT_COLUMNS[1:]) for r in store.read("acidentes").collect()} == known


def test_vehicle_counts_cover_whole_versions(spark, small):
    t = Tables(spark, small)
    people = t.prf_people.collect()
    last = {}
    for r in people:
        last[r.arquivo] = max(last.get(r.arquivo, (r.carregado_em, r.etag)), (r.carregado_em, r.etag))
    vehicles = defaultdict(set)
    for r in people:
        if r.etag == last[r.arquivo][1] and _usable(r.id, r.tipo_veiculo, r.id_veiculo):
            vehicles[r.id.strip(" "), r.tipo_veiculo.strip(" "), last[r.arquivo]].add(r.id_veiculo.strip(" "))
    known = {r.origem_id_externo for r in q.load_prf_accidents(spark, small).collect()}
    expected = {key[:2]: len(vehicles[key]) for key in sorted(vehicles) if key[0] in known}
    got = q.prf_vehicles_per_accident(spark, small).collect()
    assert {(r.origem_id_externo, r.tipo_veiculo): r.qtd for r in got} == expected and len(got) == len(expected)
