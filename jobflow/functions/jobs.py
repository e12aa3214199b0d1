"""Business rules that turn a source job into its gold form.

Matching is exact and case-sensitive; a null or unknown value falls into
the last branch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobflow.schemas import STATUS_LABELS, STATUS_OTHER, STATUS_PT


def contact_type_pt(c: Column) -> Column:
    """Exactly PERSON gives PESSOA; anything else, null included, EMPRESA."""
    return F.when(c == F.lit("PERSON"), F.lit("PESSOA")).otherwise(F.lit("EMPRESA"))


def status_pt(c: Column) -> Column:
    """COMPLETED/FAILED/CANCELED to their Portuguese form; else EM_PROCESSAMENTO."""
    out = None
    for src, dst in STATUS_PT.items():
        out = (F.when if out is None else out.when)(c == F.lit(src), F.lit(dst))
    return out.otherwise(F.lit(STATUS_OTHER))


def is_success(c: Column) -> Column:
    """Status is exactly COMPLETED; false for null."""
    return c.eqNullSafe(F.lit("COMPLETED"))


def needs_reprocessing(c: Column) -> Column:
    """Status is exactly FAILED or CANCELED; false for null."""
    return F.coalesce(c.isin("FAILED", "CANCELED"), F.lit(False))


def size_category(n: Column) -> Column:
    """Size class by contact count, a null count comparing as 0:
    under 100 PEQUENO, to 500 MEDIO, to 1000 GRANDE, else MUITO_GRANDE."""
    m = F.coalesce(n, F.lit(0))
    return (
        F.when(m < 100, F.lit("PEQUENO"))
        .when(m <= 500, F.lit("MEDIO"))
        .when(m <= 1000, F.lit("GRANDE"))
        .otherwise(F.lit("MUITO_GRANDE"))
    )


def minutes_per_contact(duration: Column, n: Column) -> Column:
    """Duration divided by the contact count, 0 when the count is 0 or null."""
    return F.when(F.coalesce(n, F.lit(0)) != 0, duration / n.cast("double")).otherwise(
        F.lit(0.0)
    )


def status_label(c: Column) -> Column:
    """English label of a gold status; null for any other value."""
    out = None
    for src, dst in STATUS_LABELS.items():
        out = (F.when if out is None else out.when)(c == F.lit(src), F.lit(dst))
    return out
