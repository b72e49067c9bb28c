"""Timestamp parsing and formatting.

All functions are independent of the session time zone: instants are built
with an explicit zone or from epoch arithmetic, and dates are taken in UTC.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.keys import ColumnLike, _col

_MICROS_PER_DAY = 86_400_000_000

# Lenient Silver parsing: yyyy[-MM[-dd[(T| )HH:mm[:ss[.f{1,6}]][Z|+-HH:mm]]]]
_LENIENT = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)

# Feed ISO-8601 text: YYYY-MM-DD[(T| )hh[:mm[:ss[.fff|.ffffff]]][+-hh:mm]]
_FEED_ISO = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{3}|\d{6}))?)?)?([+-]\d{2}:\d{2})?)?\z"
)

# Instants Python's datetime can represent: years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def _number(text: Column) -> Column:
    """Digits as an int; NULL for NULL or ""."""
    return F.nullif(text, F.lit("")).try_cast("int")


def _parts(text: Column, offset_pattern: str) -> dict[str, Column]:
    """Split text already matching one of the shapes above into its fields.

    Positions are fixed up to the day; the offset is taken from the end and the
    remaining clock is split on ':' and '.'. One regex and one split per value.
    """
    rest = F.substring(text, 12, 64)
    offset = F.regexp_extract(rest, offset_pattern, 0)
    clock = F.substring(rest, F.lit(1), F.length(rest) - F.length(offset))
    pieces = F.split(clock, r"[:.]")
    return {
        "year": _number(F.substring(text, 1, 4)),
        "month": _number(F.substring(text, 6, 2)),
        "day": _number(F.substring(text, 9, 2)),
        "hour": F.coalesce(_number(F.try_element_at(pieces, F.lit(1))), F.lit(0)),
        "minute": F.coalesce(_number(F.try_element_at(pieces, F.lit(2))), F.lit(0)),
        "second": F.coalesce(_number(F.try_element_at(pieces, F.lit(3))), F.lit(0)),
        "fraction": F.coalesce(F.try_element_at(pieces, F.lit(4)), F.lit("")),
        "offset": offset,
    }


def _offset_seconds(offset: Column) -> Column:
    """Seconds east of UTC for "Z", "+HH:mm" or "-HH:mm"; 0 for ""."""
    hours = F.substring(offset, 2, 2).try_cast("int")
    minutes = F.substring(offset, 5, 2).try_cast("int")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(offset.isin("", "Z"), F.lit(0)).otherwise(sign * (hours * 3600 + minutes * 60))


def _clock_ok(p: dict[str, Column]) -> Column:
    return (p["hour"] <= 23) & (p["minute"] <= 59) & (p["second"] <= 59)


def lenient_timestamp(c: ColumnLike) -> Column:
    """Parse text to a UTC instant, NULL when unparseable (never an error).

    Accepts a year-first date ``yyyy[-MM[-dd]]``, optionally followed by ``T``
    or a space and ``HH:mm[:ss[.fraction of up to 6 digits]]``, optionally
    followed by ``Z`` or ``+-HH:mm`` (applied; no offset means UTC). Invalid
    calendar dates, times without a date, longer digit strings and words give
    NULL, as do instants before 0001-01-02 or after 9999 in UTC.
    """
    text = _col(c)
    p = _parts(text, r"(Z|[+-]\d{2}:\d{2})$")
    month = F.coalesce(p["month"], F.lit(1))
    day = F.coalesce(p["day"], F.lit(1))
    fraction = F.when(p["fraction"] == "", F.lit("0")).otherwise(p["fraction"])
    seconds = F.concat(p["second"].cast("string"), F.lit("."), fraction).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(p["year"], month, day, p["hour"], p["minute"], seconds, F.lit("UTC"))
    shift = _offset_seconds(p["offset"])
    offset_ok = (F.abs(shift) <= 18 * 3600) & (F.coalesce(F.substring(p["offset"], 5, 2).try_cast("int"), F.lit(0)) <= 59)
    valid = text.rlike(_LENIENT) & _clock_ok(p) & offset_ok
    micros = F.unix_micros(local) - shift.cast("long") * 1_000_000
    # Keep instants every client can represent: from 0001-01-02 (Python's local
    # time conversion fails on the first day of year 1) to the end of 9999, UTC.
    representable = micros.between((_MIN_EPOCH_SECONDS + 86_400) * 1_000_000,
                                   _MAX_EPOCH_SECONDS * 1_000_000 + 999_999)
    return F.when(valid & local.isNotNull() & representable, F.timestamp_micros(micros))


def feed_timestamp_text(c: ColumnLike) -> Column:
    """Normalise feed ISO-8601 text to canonical ISO text, NULL when invalid.

    "Z" anywhere is first read as "+00:00". Accepted: ``YYYY-MM-DD``,
    optionally ``T`` or a space and ``hh[:mm[:ss[.fff|.ffffff]]]``, optionally
    an offset ``+-hh:mm``. Output ``YYYY-MM-DDThh:mm:ss``, then ``.ffffff`` only
    for a non-zero fraction, then the offset as given. A date alone is midnight
    with no offset.
    """
    text = F.replace(_col(c), F.lit("Z"), F.lit("+00:00"))
    p = _parts(text, r"[+-]\d{2}:\d{2}$")
    offset = p["offset"]
    offset_ok = (offset == "") | (
        (F.substring(offset, 2, 2).try_cast("int") <= 23) & (F.substring(offset, 5, 2).try_cast("int") <= 59)
    )
    real_date = F.try_make_timestamp(p["year"], p["month"], p["day"], F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    valid = text.rlike(_FEED_ISO) & real_date.isNotNull() & _clock_ok(p) & offset_ok
    clock = F.concat_ws(":", *[F.lpad(p[k].cast("string"), 2, "0") for k in ("hour", "minute", "second")])
    fraction = F.rpad(p["fraction"], 6, "0")
    fraction_text = F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit(""))
    return F.when(valid, F.concat(F.substring(text, 1, 10), F.lit("T"), clock, fraction_text, offset))


def _epoch_text(seconds: Column, micros_of_second: Column | None) -> Column:
    day = F.date_from_unix_date(F.floor(seconds / 86400).try_cast("int")).cast("string")
    of_day = F.pmod(seconds, F.lit(86400))
    clock = F.concat_ws(
        ":",
        F.lpad(F.floor(of_day / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(of_day, F.lit(60)).cast("string"), 2, "0"),
    )
    fraction = F.lit("")
    if micros_of_second is not None:
        fraction = F.when(micros_of_second != 0,
                          F.concat(F.lit("."), F.lpad(micros_of_second.cast("string"), 6, "0"))).otherwise(fraction)
    return F.concat(day, F.lit("T"), clock, fraction, F.lit("+00:00"))


def epoch_millis_text(c: ColumnLike) -> Column:
    """Epoch milliseconds (an integer column) as UTC ISO text with ``+00:00`` and
    six fraction digits unless zero; NULL outside years 1 to 9999."""
    millis = _col(c).cast("long")
    seconds = F.floor(millis / 1000)
    in_range = millis.between(_MIN_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000 + 999)
    return F.when(in_range, _epoch_text(seconds, F.pmod(millis, F.lit(1000)) * 1000))


def epoch_seconds_text(c: ColumnLike) -> Column:
    """Epoch seconds (an integer column) as UTC ISO text with ``+00:00`` and no
    fraction; NULL outside years 1 to 9999."""
    seconds = _col(c).cast("long")
    return F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), _epoch_text(seconds, None))


def utc_date(c: ColumnLike) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).try_cast("int"))


def utc_instant(day: date, at: time = time(12, 0)) -> datetime:
    """``day`` at clock time ``at`` in UTC, as an aware datetime for ``F.lit``."""
    return datetime.combine(day, at, tzinfo=timezone.utc)
