"""ISO 8601 parsing and formatting, independent of the session time zone.

Every timestamp in the model is TIMESTAMP_NTZ holding UTC wall time.  Text is
parsed with a regular expression into its parts and rebuilt with
``try_make_timestamp_ntz``, so an impossible date is null rather than an
error, and no session time zone is consulted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO 8601 calendar date (extended or basic), an optional one-character
# separator and time (HH, HH:MM or HH:MM:SS with an optional fraction),
# then an optional Z or UTC offset.
ISO_PATTERN = (
    r"^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))"
    r"(?:.(\d{2})(?::(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def given(c: Column) -> Column:
    """A text argument counts as given when it is neither null nor empty."""
    return c.isNotNull() & (c != F.lit(""))


def iso_split(c: Column) -> Column:
    """ISO text rewritten by one ``regexp_replace`` into its parts and cut by
    one ``split``: year, month, day, hour, minute, second, fraction, offset,
    and a marker that is present only when the whole text matched."""
    return F.split(F.regexp_replace(c, ISO_PATTERN, "$1$4|$2$5|$3$6|$7|$8|$9|$10|$11|ok"), r"\|")


def offset_digits(parts: Column) -> Column:
    """The digits of the offset among ``iso_split`` parts; empty for none or Z."""
    return F.regexp_replace(F.get(parts, F.lit(7)), r"[^0-9]", "")


def iso_from_split(parts: Column, digits: Column, text: Column) -> Column:
    """The parsed struct from ``iso_split`` parts: ``wall_seconds``
    (TIMESTAMP_NTZ of the wall time cut to seconds, null when invalid),
    ``micros`` (the fraction, to microseconds) and ``offset_minutes`` (0 for
    none or Z).  ``parts`` and ``digits`` should be columns of their own (see
    ``with_iso``): an expression repeated inside conditional branches is
    evaluated once per use."""

    def part(i: int) -> Column:
        return F.get(parts, F.lit(i - 1))

    def num(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")).cast("int"), F.lit(0))

    def two_digits(at: int) -> Column:
        # With a 0 in front, missing digits are no failed cast.
        return F.coalesce(F.concat(F.lit("0"), F.substring(digits, at, 2)).cast("int"), F.lit(0))

    ok = text.isNotNull() & (F.size(parts) == 9) & (part(9) == F.lit("ok"))
    sec = num(6)
    wall = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), sec.cast("decimal(8,6)"))
    micros = F.coalesce(F.rpad(F.substring(part(7), 1, 6), 6, "0").cast("int"), F.lit(0))
    sign = F.when(F.startswith(part(8), F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
    off_min = (two_digits(1) * 60 + two_digits(3)) * sign
    # Second 60 is rejected, as strict ISO readers do.
    wall = F.when(ok & (sec < 60), wall)
    return F.struct(
        wall.alias("wall_seconds"),
        F.when(ok, micros).alias("micros"),
        F.when(ok, off_min).alias("offset_minutes"),
    )


def with_iso(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add column ``name`` holding the parsed struct of ISO ``text``, with
    the regex work staged in columns of its own so it runs once per row."""
    parts, digits = f"{name}_parts", f"{name}_digits"
    df = df.withColumn(parts, iso_split(text)).withColumn(digits, offset_digits(F.col(parts)))
    return df.withColumn(name, iso_from_split(F.col(parts), F.col(digits), text)).drop(parts, digits)


def iso_struct(c: Column) -> Column:
    """Parsed struct of ISO text as one expression (for a single use; inside
    a DataFrame prefer ``with_iso``)."""
    parts = iso_split(c)
    return iso_from_split(parts, offset_digits(parts), c)


def relabel_from(parts: Column) -> Column:
    """Wall time of parsed ISO text, offset dropped, fraction kept."""
    return F.timestamp_add("MICROSECOND", parts["micros"], parts["wall_seconds"])


def instant_seconds_from(parts: Column) -> Column:
    """UTC instant of parsed ISO text cut to whole seconds (offsets are whole
    minutes, so cutting before or after the shift is the same)."""
    return F.timestamp_add("MINUTE", -parts["offset_minutes"], parts["wall_seconds"])


def add_millis(seconds: Column, parts: Column) -> Column:
    """A time in whole seconds with the fraction of its parsed ISO text, at
    millisecond precision."""
    return F.timestamp_add("MILLISECOND", F.coalesce((parts["micros"] / 1000).cast("int"), F.lit(0)), seconds)


def instant_ms_from(parts: Column) -> Column:
    """UTC instant of parsed ISO text at millisecond precision."""
    return add_millis(instant_seconds_from(parts), parts)


def relabel_wall_time(c: Column) -> Column:
    """ISO text to TIMESTAMP_NTZ keeping its wall time: any offset is dropped,
    not applied; a bare date is midnight; the fraction is kept to
    microseconds.  Null for missing or invalid text."""
    return relabel_from(iso_struct(c))


def parse_instant_ms(c: Column) -> Column:
    """ISO text to the UTC instant it names, at millisecond precision (the
    precision of the upstream clock); the offset is applied.  Null when the
    text is null or unparsable; callers decide whether that is an error."""
    return instant_ms_from(iso_struct(c))


def format_iso_utc(ts: Column) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ssZ`` with the fraction cut off, not
    rounded; null stays null."""
    s = ts.cast("string")
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("Z"))


def format_br_minutes(ts: Column) -> Column:
    """Short Brazilian form ``dd/MM/yyyy HH:mm`` of a UTC wall time."""
    s = ts.cast("string")
    return F.concat(
        F.substring(s, 9, 2),
        F.lit("/"),
        F.substring(s, 6, 2),
        F.lit("/"),
        F.substring(s, 1, 4),
        F.lit(" "),
        F.substring(s, 12, 5),
    )


def cut_to_seconds(ts: Column) -> Column:
    """Drop the fraction of a TIMESTAMP_NTZ (towards the past)."""
    return F.try_make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.second(ts).cast("decimal(8,6)"),
    )
