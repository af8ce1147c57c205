"""fleetlens: driver-fatigue telemetry and road-accident analytics on Apache Spark.

Raw camera batches become typed silver tables (readings, alerts, shifts), which feed
additive gold tables (daily KPIs, alert cubes, fatigue by driving hour, rankings, route
performance) and a live fleet view. A second line cleanses the yearly road-police
accident files into accident tables and their hotspot, segment and severity profiles.

Every job is a DataFrame plan: Catalyst prunes, pushes filters and picks join strategies,
adaptive execution sizes shuffles and splits skewed keys at run time.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
