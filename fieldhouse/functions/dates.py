"""Date and time functions. All timestamps are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from fieldhouse.functions.sql import bind, literal
from fieldhouse.functions.text import full_match

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PLAIN_UTC_PATTERN = _DATE_PATTERN + r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?)?"
_ISO_8601_PATTERN = (
    r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)"
    r"(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<fraction>\d{1,6})\d*+)?)?)?"
    r"(?:Z|(?<sign>[+-])(?<zoneHour>[01]\d|2[0-3])(?::?(?<zoneMinute>[0-5]\d))?)?)?"
)
# Capture groups for year, month, day, hour, minute, seconds, offset hours and offset minutes.
# The leading zeros make omitted components default to zero.
_ISO_PARTS_REPLACEMENT = "$1 $3 $4 0$5 0$7 0$8.$9 $10\\0$11 $10\\0$12"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> str:
    """Build a `timestamp_ntz` literal, converting a timezone-aware datetime to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def try_date(text: str) -> str:
    """Parse a yyyy-mm-dd date, returning null for any other format or an invalid date."""
    return f"IF({full_match(text, _DATE_PATTERN)}, try_cast({text} AS date), NULL)"


def try_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 calendar date with optional time and offset to UTC, or null if invalid.

    A plain cast would drop an offset instead of applying it, accept '2026' and reject
    '20260407', so it is only used for the common UTC format.
    """
    parts = f"split(regexp_replace({text}, {literal(_ISO_8601_PATTERN)}, {literal(_ISO_PARTS_REPLACEMENT)}), ' ')"
    utc_timestamp = """try_make_timestamp_ntz(
            int(part[0]), int(part[1]), int(part[2]), int(part[3]), int(part[4]),
            CAST(part[5] AS decimal(16,6))
        ) - make_dt_interval(0, int(part[6]), int(part[7]))"""
    return f"""CASE
        WHEN {full_match(text, _PLAIN_UTC_PATTERN)} THEN try_cast({text} AS timestamp_ntz)
        WHEN {full_match(text, _ISO_8601_PATTERN)} THEN {bind("part", parts, utc_timestamp)} END"""


def age_on(birth_date: str, as_of: date) -> str:
    """Return the age in completed years on `as_of`, or null if the birth date is later."""
    is_before_birthday = f"month({birth_date}) * 100 + day({birth_date}) > {as_of.month * 100 + as_of.day}"
    years = f"{as_of.year} - year({birth_date}) - IF({is_before_birthday}, 1, 0)"
    return f"IF({birth_date} <= DATE '{as_of.isoformat()}', {years}, NULL)"
