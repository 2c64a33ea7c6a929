"""Parsing of publish dates into UTC instants and dates.

Both parsers match the text against an explicit grammar first and build the
instant with ``try_make_timestamp``, so impossible dates (February 30), text
Spark would otherwise accept leniently ("now", "2026-07") and the session
time zone never influence the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of RFC 822 dates, January first.
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# RFC 822 zone names and their fixed UTC offsets (no daylight-saving rules).
_ZONE_OFFSETS = {
    "GMT": "+00:00", "UT": "+00:00", "Z": "+00:00",
    "EST": "-05:00", "EDT": "-04:00",
    "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00",
    "PST": "-08:00", "PDT": "-07:00",
}

# Optional weekday, day, month name, 2- or 4-digit year, hours:minutes with
# optional seconds, then a numeric offset or a zone name.
_RFC822 = (
    r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4}|\d{2})\s+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|[A-Za-z]{1,3})$"
)

# ISO 8601 date-time with a zone designator (Z or an offset).
_ISO_ZONED = (
    r"^(\d{4})-(\d{2})-(\d{2})[Tt ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?"
    r"([Zz]|[+-]\d{2}:?\d{2})$"
)

# ISO text as stored in published_at: a calendar date, optionally a time with
# optional seconds and fraction, optionally Z or a +HH:MM offset.
_ISO_TEXT = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?\d*)?"
    r"(Z|[+-]\d{2}:\d{2})?)?\z"
)


def _int(text: Column) -> Column:
    return F.when(text != "", text.cast("int"))


def _seconds(whole: Column, fraction: Column | None = None) -> Column:
    secs = F.when(whole == "", F.lit("0")).otherwise(whole)
    if fraction is not None:
        secs = F.concat(secs, fraction)
    return secs.cast("decimal(16,6)")


def _offset_zone(offset: Column) -> Column:
    """'+0530' or '+05:30' → '+05:30', the form accepted as a zone id.

    NULL for offsets beyond 18 hours, which no zone has.
    """
    digits = F.regexp_replace(offset, ":", "")
    possible = digits.rlike(r"^[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)$")
    return F.when(
        possible, F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2))
    )


# Separator for the capture groups of one match; never part of a date.
_SEP = "\u0001"


def _groups(text: Column, pattern: str, count: int, build) -> Column:
    """``build(groups)`` from one anchored match of ``pattern``, else NULL.

    The match runs once: ``regexp_replace`` rewrites a matching text to its
    groups joined by a separator, which is split and bound to a lambda
    variable, so each field is read without matching again.  A text that
    does not match comes back unchanged and splits into a single part.
    """
    replaced = F.regexp_replace(text, pattern, _SEP.join(f"${i}" for i in range(1, count + 1)))
    parts = F.split(replaced, _SEP, -1)
    built = F.transform(
        F.array(parts),
        lambda p: F.when(F.size(p) == count, build([F.get(p, i) for i in range(count)])),
    )
    return F.get(built, 0)


def _rfc822_fields(g) -> Column:
    day, month_name, year_text, hour, minute, seconds, zone_text = g
    month = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), F.lower(month_name)).cast("int")
    year = F.when(F.length(year_text) == 2, F.lit(2000) + _int(year_text)).otherwise(_int(year_text))
    zone_map = F.create_map(*[x for k, v in _ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
    zone = F.when(F.substring(zone_text, 1, 1).isin("+", "-"), _offset_zone(zone_text)).otherwise(
        F.try_element_at(zone_map, F.upper(zone_text))
    )
    return F.when(
        (month > 0) & zone.isNotNull(),
        F.try_make_timestamp(year, month, _int(day), _int(hour), _int(minute), _seconds(seconds), zone),
    )


def _iso_zoned_fields(g) -> Column:
    y, mo, d, h, mi, sec, frac, zone_text = g
    zone = F.when(F.upper(zone_text) == "Z", F.lit("+00:00")).otherwise(_offset_zone(zone_text))
    return F.when(
        zone.isNotNull(),
        F.try_make_timestamp(_int(y), _int(mo), _int(d), _int(h), _int(mi), _seconds(sec, frac), zone),
    )


def feed_instant(pub_date: Column) -> Column:
    """A feed item's pubDate text as a UTC instant, NULL if not accepted.

    Accepts RFC 822 dates with or without weekday, numeric offsets or zone
    names, two-digit years (20yy) and missing seconds; and ISO 8601
    date-times with Z or an offset.
    """
    text = F.btrim(pub_date, F.lit(" \t\n\x0b\x0c\r"))
    return F.coalesce(_groups(text, _RFC822, 7, _rfc822_fields), _groups(text, _ISO_ZONED, 8, _iso_zoned_fields))


def format_utc(instant: Column) -> Column:
    """UTC instant → 'yyyy-MM-ddTHH:mm:ss+00:00'; independent of session zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def feed_timestamp(pub_date: Column) -> Column:
    """Feed publish date text → UTC ISO text ending in '+00:00'."""
    return format_utc(feed_instant(pub_date))


def iso_instant(text: Column) -> Column:
    """ISO publish text → instant; text without an offset is UTC.

    The text must be a valid calendar date 'yyyy-MM-dd', optionally followed
    by 'T' or a space and a time with optional seconds and fraction, and
    optionally 'Z' or a ±HH:MM offset.  Anything else gives NULL.
    """
    return _groups(text, _ISO_TEXT, 8, _iso_text_fields)


def _iso_text_fields(g) -> Column:
    y, mo, d, h, mi, sec, frac, zone_text = g
    zone = F.when(zone_text.isin("", "Z"), F.lit("+00:00")).otherwise(_offset_zone(zone_text))
    hour, minute = (F.coalesce(_int(x), F.lit(0)) for x in (h, mi))
    return F.when(
        zone.isNotNull(),
        F.try_make_timestamp(_int(y), _int(mo), _int(d), hour, minute, _seconds(sec, frac), zone),
    )


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz")))


def utc_date_key(text: Column) -> Column:
    """ISO publish text → its UTC calendar date, NULL when it is not a date."""
    return utc_date(iso_instant(text))
