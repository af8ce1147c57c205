"""Domain vocabularies and classification expressions of the fatigue and accident data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading states a camera may report.
READING_STATES = ["alerta", "fadiga", "sonolento"]

# Alert types, in the order the alert enum declares them.
ALERT_TYPES = [
    "sonolencia", "microssono", "bocejo_excessivo", "cabeca_baixa",
    "distracao", "perda_de_face", "piscadas_excessivas", "fechamento_prolongado",
]
# Alert severities.
ALERT_SEVERITIES = ["baixa", "media", "alta", "critica"]
SEVERE = ["alta", "critica"]

# Operations-centre log: status changes of an alert, and the eight action types.
STATUS_EVENTS = ["reconhecido", "resolvido", "descartado"]
ACTION_TYPES = [
    "pausa_obrigatoria", "contato_telefonico", "troca_motorista", "treinamento",
    "advertencia", "encerramento_turno", "tentativa_contato", "monitorando",
]
# Actions that count as the centre attending an alert.
ATTENDING_ACTIONS = ["pausa_obrigatoria", "contato_telefonico", "encerramento_turno", "troca_motorista"]

VEHICLE_TYPES = ["caminhao", "onibus", "van", "carro_app"]

# Brazilian states by macro-region.
MACRO_REGIONS = {
    "Norte": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MT", "MS"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "SC", "RS"],
}

# Vehicle types (lower case) of the accident files that count as heavy vehicles.
HEAVY_VEHICLE_TYPES = [
    "caminhão", "caminhão-trator", "caminhão-tanque", "semireboque", "reboque", "ônibus", "micro-ônibus",
]

# Accident causes that point at sleep or fatigue (case-insensitive search).
SLEEP_CAUSE_PATTERN = "(?i)(dormindo|sono|fadiga|cansa)"

PROVISIONAL_COMPANY = "0" * 32

NO_REGION = "ND"
NO_VEHICLE_TYPE = "nd"


def in_domain_or(c: Column, allowed: list[str], fallback: str) -> Column:
    """Keep the value when it is exactly one of ``allowed`` (case matters), else ``fallback``."""
    return F.when(c.isin(allowed), c).otherwise(F.lit(fallback))


def macro_region(uf: Column) -> Column:
    expr = None
    for name, states in MACRO_REGIONS.items():
        expr = (F.when(uf.isin(states), F.lit(name)) if expr is None else expr.when(uf.isin(states), F.lit(name)))
    return expr.otherwise(F.lit(NO_REGION))


def risk_level(score: Column) -> Column:
    """Risk band of a fatigue score: sem_dados, baixo (<40), medio (<70), alto (<90), critico."""
    return (
        F.when(score.isNull(), F.lit("sem_dados"))
        .when(score < 40, F.lit("baixo"))
        .when(score < 70, F.lit("medio"))
        .when(score < 90, F.lit("alto"))
        .otherwise(F.lit("critico"))
    )


def fatigue_state(score: Column) -> Column:
    """State implied by a score: sonolento (>=70), fadiga (>=40), else alerta."""
    return F.when(score >= 70, F.lit("sonolento")).when(score >= 40, F.lit("fadiga")).otherwise(F.lit("alerta"))


def alert_severity(score: Column) -> Column:
    """Severity of a derived alert: critica (>=90), alta (>=80), else media."""
    return F.when(score >= 90, F.lit("critica")).when(score >= 80, F.lit("alta")).otherwise(F.lit("media"))


def alert_type(eyes_closed_ms: Column, head_pitch: Column) -> Column:
    """Type of a derived alert: microssono, cabeca_baixa or sonolencia."""
    return (
        F.when(eyes_closed_ms >= 1000, F.lit("microssono"))
        .when(head_pitch <= -15, F.lit("cabeca_baixa"))
        .otherwise(F.lit("sonolencia"))
    )


def time_band(hour: Column) -> tuple[Column, Column]:
    """(band, order) of a local hour: madrugada 1, manha 2, tarde 3, noite 4."""
    band = (
        F.when(hour < 6, F.lit("madrugada")).when(hour < 12, F.lit("manha"))
        .when(hour < 18, F.lit("tarde")).otherwise(F.lit("noite"))
    )
    order = F.when(hour < 6, F.lit(1)).when(hour < 12, F.lit(2)).when(hour < 18, F.lit(3)).otherwise(F.lit(4))
    return band, order


def light_phase(decimal_hour: Column) -> Column:
    """Light phase by decimal local hour."""
    return (
        F.when((decimal_hour >= 5) & (decimal_hour < 6.5), F.lit("Amanhecer"))
        .when((decimal_hour >= 6.5) & (decimal_hour < 18), F.lit("Pleno dia"))
        .when((decimal_hour >= 18) & (decimal_hour < 19), F.lit("Anoitecer"))
        .otherwise(F.lit("Plena Noite"))
    )


def km_band(km: Column, width: int = 50) -> Column:
    return (F.floor(F.coalesce(km, F.lit(0)) / width) * width).cast("int")


def is_heavy_vehicle(vehicle_type: Column) -> Column:
    """Heavy-vehicle test on the accident files' vehicle type (Unicode lower case)."""
    return F.coalesce(F.lower(F.trim(vehicle_type)).isin(HEAVY_VEHICLE_TYPES), F.lit(False))


def is_sleep_cause(cause: Column) -> Column:
    return F.coalesce(cause.rlike(SLEEP_CAUSE_PATTERN), F.lit(False))
