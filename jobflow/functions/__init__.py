"""Column functions: each takes and returns a Column, so it runs inside
Spark's generated code over a whole table (no Python UDFs)."""

from jobflow.functions.jobs import (
    contact_type_pt,
    is_success,
    minutes_per_contact,
    needs_reprocessing,
    size_category,
    status_label,
    status_pt,
)
from jobflow.functions.ids import canonical_uuid
from jobflow.functions.timestamps import (
    format_br_minutes,
    format_iso_utc,
    iso_struct,
    parse_instant_ms,
    relabel_wall_time,
    given,
)

__all__ = [
    "canonical_uuid",
    "contact_type_pt",
    "format_br_minutes",
    "format_iso_utc",
    "given",
    "is_success",
    "iso_struct",
    "minutes_per_contact",
    "needs_reprocessing",
    "parse_instant_ms",
    "relabel_wall_time",
    "size_category",
    "status_label",
    "status_pt",
]
