"""Readers of the raw inputs (telemetry batch objects, registries, accident files and the
accident catalog pages) and the stored tables kept by day."""

from .catalog import extract_catalog
from .daystore import DayStore
from .tables import Tables, read_bronze_json, read_prf_csv

__all__ = ["DayStore", "Tables", "extract_catalog", "read_bronze_json", "read_prf_csv"]
