"""Text that must hold exactly one JSON value.

Spark's JSON functions read the first value of a text and ignore what follows it.
Here the text is parsed as the first element of a list that goes on, so anything
that follows the value, or cuts it off, shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "end of text"


def json_document(text: Column) -> Column:
    """The parsed text, for the functions below; null if it is no JSON at all."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{END}"]')))


def json_field(document: Column, path: str, kind: str) -> Column:
    """The value at ``path`` ('' is the whole document) as ``kind``; null if the text is
    not one JSON value, the path leads nowhere, or the value is of another kind."""
    whole = F.try_variant_get(document, "$[1]", "string").eqNullSafe(END)
    return F.when(whole, F.try_variant_get(document, f"$[0]{path}", kind))


def has_list(document: Column, path: str) -> Column:
    return json_field(document, path, "array<variant>").isNotNull()


def has_object(document: Column, path: str) -> Column:
    return json_field(document, path, "map<string,variant>").isNotNull()
