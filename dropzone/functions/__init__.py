"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from dropzone.functions.columns import (
    distance_m,
    finite,
    json_double,
    json_int,
    json_text,
    norm_code,
    utc_date,
    utc_monday,
    utc_slot,
    valid_json_object,
    epoch_seconds,
)
from dropzone.functions.grid import Grid, cell_of, in_extent

__all__ = [
    "Grid",
    "cell_of",
    "in_extent",
    "distance_m",
    "finite",
    "json_double",
    "json_int",
    "json_text",
    "norm_code",
    "utc_date",
    "utc_monday",
    "utc_slot",
    "valid_json_object",
    "epoch_seconds",
]
