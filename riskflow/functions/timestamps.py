"""Publication-time parsing and UTC calendar helpers.

Every result is independent of the session time zone: times are built with
an explicit UTC zone and dates are derived from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.text import collapse_space
from riskflow.rules import MONTH_ABBREVIATIONS, MONTH_NAMES

_D12 = r"([0-9]{1,2})"
_Y4 = r"([0-9]{4})"
_FULL_MONTH_BODY = "(" + "|".join(MONTH_NAMES) + ")"
_ABBR_MONTH_BODY = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"

# The accepted spellings, tried in this order.  Each entry is a full-match
# pattern and a template that rewrites a match as "year month day hour minute
# second" (the month may still be a name).  Shapes that can match the same
# text give the same date, so the first matching shape decides, and a shape
# that matches an impossible date gives null.
_FORMATS = (
    # yyyy-mm-ddThh:mm:ssZ
    (r"^" + _Y4 + "-" + _D12 + "-" + _D12 + "[Tt]" + _D12 + ":" + _D12 + ":" + _D12 + "[Zz]$",
     "$1 $2 $3 $4 $5 $6"),
    # yyyy-mm-ddThh:mm:ss with a +hh:mm, +hhmm, -hh:mm, -hhmm or Z offset, which is dropped
    (r"^" + _Y4 + "-" + _D12 + "-" + _D12 + "[Tt]" + _D12 + ":" + _D12 + ":" + _D12
     + r"([+-][0-9]{2}:?[0-5][0-9]|Z)$", "$1 $2 $3 $4 $5 $6 $7"),
    # yyyy-mm-dd hh:mm:ss
    (r"^" + _Y4 + "-" + _D12 + "-" + _D12 + " " + _D12 + ":" + _D12 + ":" + _D12 + "$", "$1 $2 $3 $4 $5 $6"),
    # yyyy/mm/dd hh:mm
    (r"^" + _Y4 + "/" + _D12 + "/" + _D12 + " " + _D12 + ":" + _D12 + "$", "$1 $2 $3 $4 $5 0"),
    # dd-mm-yyyy
    (r"^" + _D12 + "-" + _D12 + "-" + _Y4 + "$", "$3 $2 $1 0 0 0"),
    # Month d, yyyy (full month name)
    (r"^(?i)" + _FULL_MONTH_BODY + " " + _D12 + ", " + _Y4 + "$", "$3 $1 $2 0 0 0"),
    # d Mon yyyy (abbreviated month name)
    (r"^(?i)" + _D12 + " " + _ABBR_MONTH_BODY + " " + _Y4 + "$", "$3 $2 $1 0 0 0"),
    # Mon d, yyyy (abbreviated month name)
    (r"^(?i)" + _ABBR_MONTH_BODY + " " + _D12 + ", " + _Y4 + "$", "$3 $1 $2 0 0 0"),
    # yyyy-mm-dd
    (r"^" + _Y4 + "-" + _D12 + "-" + _D12 + "$", "$1 $2 $3 0 0 0"),
)


def parse_timestamp_text(s: Column, convert_offsets: bool = False) -> Column:
    """UTC timestamp of publication-time text whose white space is already collapsed.

    Pass a projected column (``collapse_space`` of the raw value) so that the
    cleaning runs once per row rather than once per shape.  By default a UTC
    offset is dropped and the wall time is read as UTC; ``convert_offsets``
    applies the offset instead (10:00+02:00 becomes 08:00 UTC).
    """
    parts_text = None
    for pattern, template in _FORMATS:
        arm = F.regexp_replace(s, pattern, template)
        parts_text = F.when(s.rlike(pattern), arm) if parts_text is None else parts_text.when(s.rlike(pattern), arm)
    parts = F.split(parts_text, " ")
    month_text = F.lower(parts[1])
    # array_position gives 0 for a name it does not hold, hence nullif.
    month = F.coalesce(
        month_text.try_cast("int"),
        F.nullif(F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_text), F.lit(0)).cast("int"),
        F.nullif(F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_text), F.lit(0))
        .cast("int"),
    )
    # make_timestamp turns second 60 into the next minute; a time must not.
    second = F.when(parts[5].cast("int") < 60, parts[5].cast("int"))
    # No outer condition: every use of the split parts is an argument, so
    # Spark evaluates the shape matching and the split once per row.
    wall = F.try_make_timestamp(parts[0].cast("int"), month, parts[2].cast("int"), parts[3].cast("int"),
                                parts[4].cast("int"), second, F.lit("UTC"))
    if not convert_offsets:
        return wall
    offset = F.regexp_replace(F.coalesce(F.try_element_at(parts, F.lit(7)), F.lit("Z")), ":", "")
    minutes = F.when(offset == "Z", F.lit(0)).otherwise(
        F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 4, 2).cast("int")))
    return F.timestamp_micros(F.unix_micros(wall) - minutes.cast("long") * F.lit(60_000_000))


def standardize_timestamp(c: Column, convert_offsets: bool = False) -> Column:
    """UTC timestamp of a publication-time spelling, or null when none fits.

    White space is collapsed first; a missing time is midnight; an offset is
    dropped, not applied (the wall time is read as UTC), unless
    ``convert_offsets`` is set.
    """
    return parse_timestamp_text(collapse_space(c), convert_offsets)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_monday(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATETIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def parse_bound(c: Column, end: bool) -> Column:
    """A UTC timestamp for an ISO date or date-time range bound.

    A date-only start means its 00:00; a date-only end covers its whole day
    (the last microsecond of it).  A date-time with an offset is converted to
    UTC; without one it is read as UTC.  Anything else gives null.
    """
    s = F.trim(c)
    day = F.try_make_timestamp(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    if end:
        day = F.timestamp_micros(F.unix_micros(day) + F.lit(86_400_000_000 - 1))

    def g(i: int) -> Column:
        return F.regexp_extract(s, _ISO_DATETIME, i)

    secs = F.when(g(7) != "", F.concat(g(7), g(8))).otherwise(F.lit("0")).cast("decimal(8,6)")
    wall = F.try_make_timestamp(
        g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), g(4).cast("int"), g(5).cast("int"),
        secs, F.lit("UTC"))
    off = g(9)
    off_minutes = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(
        (F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1)))
        * (F.substring(off, 2, 2).cast("int") * 60 + F.substring(F.regexp_replace(off, ":", ""), 4, 2).cast("int")))
    moment = F.timestamp_micros(F.unix_micros(wall) - off_minutes.cast("long") * F.lit(60_000_000))
    return F.when(s.rlike(_ISO_DATE), day).when(s.rlike(_ISO_DATETIME) & (g(7) != "60"), moment)
