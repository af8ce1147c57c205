"""Structured Streaming forms of the telemetry jobs (raw batch files arriving over time)."""

from . import escalation, telemetry

__all__ = ["escalation", "telemetry"]
