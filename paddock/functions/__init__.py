"""Column expressions shared by the jobs (names, timestamps, scores, clocks)."""

from paddock.functions.columns import (
    audit_time,
    full_name,
    position_score,
    race_timestamp,
    wins,
)

__all__ = ["audit_time", "full_name", "position_score", "race_timestamp", "wins"]
