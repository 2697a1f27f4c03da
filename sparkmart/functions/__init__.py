"""Scalar column functions: lenient parsing, text, JSON, time and schedules."""

from .json import json_decode, json_encode
from .schedule import DailyInZone, Every, Schedule, Weekly
from .text import (
    coalesce_default,
    digits_to_long_or_zero,
    is_number_text,
    lower_text,
    parse_timestamp_ntz,
    strip_non_digits,
    strip_thousands,
    to_double_or_zero,
    to_long_or_zero,
    to_text,
    upper_text,
)
from .time import truncate_minute, utc_text, utc_text_trimmed
from .udf import map_column

__all__ = [
    "DailyInZone",
    "Every",
    "Schedule",
    "Weekly",
    "coalesce_default",
    "digits_to_long_or_zero",
    "is_number_text",
    "json_decode",
    "json_encode",
    "lower_text",
    "map_column",
    "parse_timestamp_ntz",
    "strip_non_digits",
    "strip_thousands",
    "to_double_or_zero",
    "to_long_or_zero",
    "to_text",
    "truncate_minute",
    "upper_text",
    "utc_text",
    "utc_text_trimmed",
]
