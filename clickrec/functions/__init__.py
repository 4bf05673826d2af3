"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from clickrec.functions.time import (
    EPOCH_MS_MAX, EPOCH_MS_MIN, WEEKDAY_NAMES, epoch_ms_date, epoch_ms_hour,
    epoch_ms_to_timestamp, valid_epoch_ms, weekday_name, whole_days_between,
    snapshot_epoch_ms, snapshot_date, timestamp_to_epoch_ms,
)
from clickrec.functions.numeric import rate, round_half_even, parse_integral
from clickrec.functions.ordering import global_row_number, running_totals

__all__ = [
    "EPOCH_MS_MAX", "EPOCH_MS_MIN", "WEEKDAY_NAMES", "epoch_ms_date", "epoch_ms_hour",
    "epoch_ms_to_timestamp", "valid_epoch_ms", "weekday_name", "whole_days_between",
    "snapshot_epoch_ms", "snapshot_date", "timestamp_to_epoch_ms",
    "rate", "round_half_even", "parse_integral", "global_row_number",
    "running_totals",
]
