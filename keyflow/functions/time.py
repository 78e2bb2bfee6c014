"""Time columns sent as text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions import json as js

# Concert date formats, tried in order: millisecond timestamp, then date only.
CONCERT_DATE_FORMATS = (
    ("yyyy-MM-dd HH:mm:ss.SSS", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z"),
)


def parse_time(text: Column, formats: Sequence[tuple[str, str]] = CONCERT_DATE_FORMATS) -> Column:
    """The instant of UTC text in the first matching format.
    The whole text must match its format's shape, and the date must exist;
    otherwise null."""
    parsed = [F.when(text.rlike(shape), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))) for fmt, shape in formats]
    return F.coalesce(*parsed)


def shape_of(pattern: str) -> str:
    """A regular expression for whole texts with a digit for each letter of a
    time pattern; quoted parts stand for themselves."""
    parts = [re.escape(part) if i % 2 else re.sub("[A-Za-z]", r"\\d", re.escape(part)) for i, part in enumerate(pattern.split("'"))]
    return rf"\A{''.join(parts)}\z"


def member_time(parsed: Column, name: str, pattern: str) -> Column:
    """The instant in a member of a parsed JSON object: a number counts as epoch
    milliseconds, text as UTC time in the pattern; anything else gives null."""
    number = F.when(js.is_number_type(js.member_type(parsed, name)), F.try_variant_get(parsed, js.path(name), "decimal(20,3)"))
    return F.coalesce(F.timestamp_micros(F.floor(number * 1000).try_cast("bigint")), parse_time(js.string_member(parsed, name), [(pattern, shape_of(pattern))]))


def utc_day(time: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis(time) / 86_400_000).cast("int"))


def utc_hour(time: Column) -> Column:
    """The start of an instant's UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_millis(time) / 3_600_000) * 3600)
