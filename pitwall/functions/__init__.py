"""Column expressions shared by the jobs; all are built-in Spark functions."""

from pitwall.functions.columns import (
    full_name,
    lap_text_ms,
    lineage,
    month_name,
    pit_duration_ms,
    race_start_timestamp,
)
