"""Mixed-format date cleaning: epoch milliseconds or date text, in a chosen zone.

All conversions go through TIMESTAMP_NTZ values and explicit zone arguments,
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwright.functions.numbers import PLAIN_INTEGER
from cellwright.functions.text import strip_controls

# yyyy-MM-dd, optionally followed by space or T and HH:mm:ss with an optional fraction.
DATE_TIME_TEXT = (
    r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])(?:\.([0-9]+))?)?\z"
)
# yyyy[-MM[-dd[( |T)HH:mm[:ss[.fraction]]]]]
PARTIAL_DATE_TIME_TEXT = (
    r"\A([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-5][0-9])(?:\.[0-9]+)?)?)?)?)?\z"
)
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, widened by two days
# so that every zone offset can still reach the edge years before the exact year check.
_MIN_SECONDS = -62135596800 - 2 * 86400
_MAX_SECONDS = 253402300799 + 2 * 86400


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _group(text: Column, pattern: str, idx: int) -> Column:
    g = F.regexp_extract(text, pattern, idx)
    return F.when(g != "", g)


def _in_years(ts: Column) -> Column:
    return F.when(F.year(ts).between(1, 9999), ts)


def epoch_millis_to_local(ms: Column, tz: str) -> Column:
    """Epoch milliseconds, truncated toward zero to seconds, as local time in ``tz``."""
    seconds = ((ms - ms % 1000) / 1000).cast("long")
    seconds = F.when(seconds.between(_MIN_SECONDS, _MAX_SECONDS), seconds)
    utc = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    return _in_years(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc))


def _make_ntz(y, mo, d, h, mi, s) -> Column:
    return F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, s)


def parse_date_time_text(text: Column) -> Column:
    """Valid ``yyyy-MM-dd[( |T)HH:mm:ss[.fraction]]`` text as TIMESTAMP_NTZ, else NULL."""
    p = DATE_TIME_TEXT
    frac = F.coalesce(F.substring(_group(text, p, 7), 1, 6), F.lit("0"))
    seconds = F.concat(F.coalesce(_group(text, p, 6), F.lit("00")), F.lit("."), frac)
    ts = _make_ntz(
        _group(text, p, 1).cast("int"),
        _group(text, p, 2).cast("int"),
        _group(text, p, 3).cast("int"),
        F.coalesce(_group(text, p, 4), F.lit("0")).cast("int"),
        F.coalesce(_group(text, p, 5), F.lit("0")).cast("int"),
        seconds.cast("decimal(16,6)"),
    )
    return F.when(text.rlike(p), _in_years(ts))


def mixed_to_local(raw: Column, tz: str = "UTC") -> Column:
    """Local date-time in ``tz`` of epoch-millisecond text or date text.

    Trimmed ``[+-]?digits`` is always epoch milliseconds (so ``'1998'`` is 1998 ms);
    other text must be a valid ISO-like date or date-time, read as local time.
    """
    trimmed = strip_controls(raw)
    return F.when(
        trimmed.rlike(PLAIN_INTEGER),
        epoch_millis_to_local(trimmed.try_cast("long"), tz),
    ).otherwise(parse_date_time_text(trimmed))


def _to_seconds(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a TIMESTAMP_NTZ cast to text, which no session zone shifts."""
    return F.substring(text, 1, 19)


def normalize_date_string(raw: Column, tz: str = "UTC") -> Column:
    """Mixed-format date as ``yyyy-MM-dd`` text in ``tz``."""
    return mixed_to_local(raw, tz).cast("date").cast("string")


def normalize_date_typed(raw: Column, tz: str = "UTC") -> Column:
    """Mixed-format date as a DATE in ``tz``."""
    return mixed_to_local(raw, tz).cast("date")


def normalize_timestamp_string(raw: Column, tz: str = "UTC") -> Column:
    """Mixed-format date as ``yyyy-MM-dd HH:mm:ss.SSSS`` text in ``tz``."""
    text = mixed_to_local(raw, tz).cast("string")
    return F.concat(_to_seconds(text), F.lit("."), F.rpad(F.substring(text, 21, 4), 4, "0"))


def date_to_epoch_millis(day: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds of local midnight in ``tz`` of a DATE."""
    local_midnight = day.cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local_midnight)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc)


def reformat_datetime(raw: Column) -> Column:
    """Partial ISO date-time text as ``yyyy-MM-dd HH:mm:ss``; no epoch reading, no zone shift.

    Missing parts start their period, so ``'1998'`` gives ``1998-01-01 00:00:00``.
    """
    p = PARTIAL_DATE_TIME_TEXT
    t = strip_controls(raw)
    ts = _make_ntz(
        _group(t, p, 1).cast("int"),
        F.coalesce(_group(t, p, 2), F.lit("1")).cast("int"),
        F.coalesce(_group(t, p, 3), F.lit("1")).cast("int"),
        F.coalesce(_group(t, p, 4), F.lit("0")).cast("int"),
        F.coalesce(_group(t, p, 5), F.lit("0")).cast("int"),
        F.coalesce(_group(t, p, 6), F.lit("0")).cast("decimal(16,6)"),
    )
    return F.when(t.rlike(p), _to_seconds(_in_years(ts).cast("string")))


def epoch_millis_to_utc_date(ms: Column) -> Column:
    """Epoch milliseconds as the UTC calendar date (floor), NULL outside years 1-9999."""
    ok = ms.between(_MIN_SECONDS * 1000, _MAX_SECONDS * 1000)
    return _in_years(F.timestamp_add("MILLISECOND", F.when(ok, ms), _epoch_ntz())).cast("date")


def iso_date_text(text: Column) -> Column:
    """A valid ``yyyy-MM-dd`` string as a DATE, else NULL."""
    p = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    ts = _make_ntz(
        _group(text, p, 1).cast("int"),
        _group(text, p, 2).cast("int"),
        _group(text, p, 3).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(p), _in_years(ts).cast("date"))
