"""Registry rule checks on small made-up registries that break every rule, compared with the
plain-SQL statement of the rules run by DuckDB over the same rows."""

import datetime as dt
from collections import Counter

import duckdb
import pandas as pd

from fleetlens.plans import registry

T0 = dt.datetime(2026, 5, 1)


def h(n):
    return T0 + dt.timedelta(hours=n)


# Made-up links: cam-a has nested, touching and open links; cam-b has two open links;
# veh-2 is open on two cameras; link 9 ends before it starts.
LINKS = [
    (1, "cam-a", "veh-1", h(0), h(10)),
    (2, "cam-a", "veh-3", h(2), h(4)),     # inside link 1
    (3, "cam-a", "veh-4", h(10), h(12)),   # touches link 1 only (half-open)
    (4, "cam-a", "veh-5", h(11), None),    # open, overlaps link 3
    (5, "cam-b", "veh-2", h(0), None),
    (6, "cam-b", "veh-6", h(5), None),
    (7, "cam-c", "veh-2", h(0), None),
    (8, "cam-d", "veh-7", h(0), h(1)),
    (9, "cam-d", "veh-8", h(3), h(2)),
    (10, "cam-e", "veh-9", h(0), h(1)),
    (11, "cam-e", "veh-9", h(1), h(2)),
]

# Made-up drivers: codes differ only by case and spaces within one company; drivers with
# no company share no key.
DRIVERS = [
    ("d1", "ABC_1 ", "co-1", None),
    ("d2", "abc_1", "co-1", None),
    ("d3", "abc_1", "co-2", None),
    ("d4", "ABC_1", "co-1", h(1)),
    ("d5", "x9", None, None),
    ("d6", "X9", None, None),
]


def frames(spark):
    links = pd.DataFrame(LINKS, columns=["vinculo_id", "device_id", "placa_hash", "inicio", "fim"])
    links[["inicio", "fim"]] = links[["inicio", "fim"]].astype("datetime64[us]")  # as the parquet tables store them
    drivers = pd.DataFrame(DRIVERS, columns=["motorista_hash", "codigo", "empresa_cnpj_hash", "arquivado_em"])
    sl = spark.createDataFrame(links.astype(object).where(links.notna(), None),
                               "vinculo_id long, device_id string, placa_hash string, inicio timestamp, fim timestamp")
    sd = spark.createDataFrame(drivers.astype(object).where(drivers.notna(), None),
                               "motorista_hash string, codigo string, empresa_cnpj_hash string, arquivado_em timestamp")
    return links, drivers, sl, sd


def test_every_rule_is_reported_as_sql_states_it(spark):
    links, drivers, sl, sd = frames(spark)
    got = Counter(tuple(r) for r in registry.registry_integrity_checks(sl, sd).collect())
    con = duckdb.connect()
    con.register("camera_links", links)
    con.register("fleet_drivers", drivers)
    want = Counter(con.execute(registry.REGISTRY_INTEGRITY_SQL).fetchall())
    assert got == want
    assert got == Counter([
        ("camera_duas_abertas", "cam-b", 2),
        ("veiculo_duas_abertas", "veh-2", 2),
        ("intervalo_invertido", "9", 1),
        ("sobreposicao_camera", "cam-a", 4),
        ("sobreposicao_camera", "cam-b", 2),
        ("codigo_duplicado", "co-1|abc_1", 2),
    ])
