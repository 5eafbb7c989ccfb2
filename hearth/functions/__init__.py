"""Column expressions used across the jobs. All are built-in Spark expressions (no UDFs)."""

from hearth.functions.parse import (
    as_timestamp,
    json_bool,
    json_double,
    json_whole_number,
    strict_date,
    utc_wall_time,
)
from hearth.functions.fingerprint import encode_values, row_fingerprint, fingerprint_number

__all__ = [
    "as_timestamp",
    "json_bool",
    "json_double",
    "json_whole_number",
    "strict_date",
    "utc_wall_time",
    "encode_values",
    "row_fingerprint",
    "fingerprint_number",
]
