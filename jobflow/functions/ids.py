"""Workspace id normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_uuid(c: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 form of a UUID typed in any common
    spelling (upper case, braces, ``urn:uuid:`` prefix, no hyphens); null
    when the text is not a UUID.

    Steps: drop every ``urn:`` and ``uuid:``, strip braces at both ends,
    drop all hyphens; what is left must be exactly 32 hex digits.
    """
    s = F.replace(F.replace(c, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    s = F.regexp_replace(s, r"^[{}]+|[{}]+$", "")
    s = F.replace(s, F.lit("-"), F.lit(""))
    h = F.lower(s)
    canon = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    # `$` also matches before a last newline, which the length rules out.
    return F.when(s.rlike(r"^[0-9A-Fa-f]{32}$") & (F.length(s) == 32), canon)
