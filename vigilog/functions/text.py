"""Text helpers: blank tests, UTF-8 decoding and time texts, all as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space: not Unicode White_Space (space, tab, line breaks, no-break and other
# Unicode spaces) and not one of the information separators U+001C to U+001F, which both consumers' blank
# tests also skip.
_VISIBLE = "(?U)[^\\s\\x1c-\\x1f]"


def has_visible_char(value: Column) -> Column:
    """True when ``value`` holds a character that is not white space; NULL gives false."""
    return F.coalesce(value.rlike(_VISIBLE), F.lit(False))


def has_visible_char_unicode(value: Column) -> Column:
    """Same test as :func:`has_visible_char` (the activity consumer's ``str.strip`` definition)."""
    return has_visible_char(value)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(raw.cast("string"))


def utc_seconds_text(now: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC (the session time zone must be UTC)."""
    return F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_isoformat_z(now: Column) -> Column:
    """Python's ``datetime.isoformat() + 'Z'`` of a UTC time: microseconds shown unless they are zero."""
    micros = F.pmod(F.unix_micros(now), F.lit(1000000))
    return F.concat(
        F.when(micros == 0, F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss"))
        .otherwise(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")),
        F.lit("Z"),
    )


def utc_millis_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` then ``.`` and the milliseconds without trailing zeros, omitted when zero."""
    millis = F.regexp_replace(F.date_format(ts, "SSS"), "0+$", "")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(millis == "", F.lit("")).otherwise(F.concat(F.lit("."), millis)),
    )


def utc_date_parts(now: Column) -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` texts of a UTC time, for ``year=/month=/day=`` folders."""
    return {
        "year": F.date_format(now, "yyyy"),
        "month": F.date_format(now, "MM"),
        "day": F.date_format(now, "dd"),
    }


def utc_hour_bucket(now: Column) -> Column:
    """``yyyy-MM-dd--HH`` of a UTC time, for hourly ``bucket=`` folders."""
    return F.date_format(now, "yyyy-MM-dd--HH")
