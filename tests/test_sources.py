"""Raw sources read back exactly what was written: JSON batch objects (enveloped or bare)
and Latin-1 road-police CSV files."""

import json
import os
import tempfile

from fleetlens.sources import read_bronze_json, read_prf_csv

# Made-up batch objects for the test: one enveloped, one bare, one without alerts.
READING = {"registrado_em": "2026-10-10T08:00:00Z", "score_fadiga": 41.5, "estado": "alerta", "ear": 0.3,
           "mar": 0.4, "perclos": 0.1, "blink_rate": 12.0, "pitch": -3.0, "yaw": 1.0, "roll": 0.5,
           "latitude": -23.5, "longitude": -46.6, "velocidade_kmh": 80.0, "duracao_olhos_fechados_ms": 120}
ALERT = {"disparado_em": "2026-10-10T08:00:00Z", "tipo": "microssono", "gravidade": "alta", "score_fadiga": 91.0,
         "mensagem": "olhos fechados"}
BATCH = {"schema_version": "1", "device_id": "DG-Edge-0001", "motorista_hash": "ab" * 32, "veiculo_hash": None,
         "tipo_veiculo": "onibus", "turno_id": None, "enviado_em": "2026-10-10T08:00:05Z",
         "leituras": [READING], "alertas": [ALERT]}


def _write(folder, rel, doc):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)


def test_bronze_json_reads_envelope_and_bare_documents(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "eventos/dt=2026-10-10/hr=08/a.json",
           {"ingest_id": "i1", "ingest_timestamp": "2026-10-10T08:00:06Z", "api_request_id": "r1",
            "source_ip": "10.0.0.1", "payload": BATCH})
    _write(root, "eventos/dt=2026-10-10/hr=08/b.json", dict(BATCH, device_id="dg-edge-0002"))
    _write(root, "eventos/dt=2026-10-10/hr=09/c.json", {k: v for k, v in BATCH.items() if k != "alertas"})
    rows = {r["bronze_key"]: r for r in read_bronze_json(spark, os.path.join(root, "eventos")).collect()}
    assert set(rows) == {"eventos/dt=2026-10-10/hr=08/a.json", "eventos/dt=2026-10-10/hr=08/b.json",
                         "eventos/dt=2026-10-10/hr=09/c.json"}
    a = rows["eventos/dt=2026-10-10/hr=08/a.json"]
    assert a["ingest_id"] == "i1" and a["device_id"] == "DG-Edge-0001" and a["schema_version"] == "1"
    assert a["ingest_timestamp"].isoformat() == "2026-10-10T08:00:06"
    r = a["leituras"][0]
    assert (r["registrado_em"], r["score_fadiga"], r["pitch"], r["head_pitch"]) == (
        "2026-10-10T08:00:00Z", 41.5, -3.0, None)
    assert a["alertas"][0]["tipo"] == "microssono"
    b = rows["eventos/dt=2026-10-10/hr=08/b.json"]
    assert b["device_id"] == "dg-edge-0002" and b["ingest_id"] is None and len(b["leituras"]) == 1
    assert rows["eventos/dt=2026-10-10/hr=09/c.json"]["alertas"] == []


def test_prf_csv_keeps_latin1_text_and_landing_path(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "conjunto=acidentes", "ano=2024")
    os.makedirs(folder)
    # Made-up accident rows for the test, with accents and a blank field.
    text = ("id;data_inversa;horario;uf;municipio;causa_acidente;classificacao_acidente\n"
            "1;2024-01-05;07:30:00;SP;SÃO PAULO;Condutor Dormindo;Com Vítimas Feridas\n"
            "2;05/01/2024;23:10;MG;BELO HORIZONTE;;NA\n")
    with open(os.path.join(folder, "acidentes.csv"), "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = {r["id"]: r for r in read_prf_csv(spark, root).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"]["municipio"] == "SÃO PAULO" and rows["1"]["classificacao_acidente"] == "Com Vítimas Feridas"
    assert rows["2"]["causa_acidente"] is None and rows["2"]["horario"] == "23:10"
    assert "conjunto=acidentes/ano=2024/acidentes.csv" in rows["1"]["arquivo"]
