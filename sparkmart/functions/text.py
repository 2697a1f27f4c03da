"""Lenient text-to-number parsing and text clean-up, as JVM-side column expressions.

Every function here works the same with ANSI mode on or off: parsing goes through
``try_cast`` so a bad value becomes a default instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space is allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Places that an exponent moves the point at most; further, any number is 0 or out of range.
MOST_PLACES = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_digits(c: Column | str) -> Column:
    """Delete every character that is not an ASCII digit 0-9 (NULL stays NULL)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def strip_thousands(c: Column | str) -> Column:
    """Delete every comma."""
    return F.translate(_col(c), ",", "")


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, newlines, form feed)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_PATTERN``)."""
    return _col(c).rlike(NUMBER_PATTERN)


def to_long_or_zero(c: Column | str) -> Column:
    """Read a decimal number and truncate toward zero; bad, missing or out of range gives 0.

    Without an exponent the integer part is cut from the text itself, so every digit
    is exact and nothing is rounded ('12.7' gives 12, '0.9999999999' gives 0, '-5'
    gives -5). An exponent moves the point in the text first, so the same holds.
    """
    text = strip_spaces(_col(c).cast("string"))
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.when(text.rlike("[eE]"), _moved_by_exponent(text, digits)).otherwise(digits)
    whole = F.concat(sign, F.when(whole == F.lit(""), F.lit("0")).otherwise(whole)).try_cast("bigint")
    return F.coalesce(F.when(is_number_text(text), whole), F.lit(0).cast("bigint"))


def _moved_by_exponent(text: Column, digits: Column) -> Column:
    """The digits before the point of a number with an exponent, without zeros in front."""
    every = F.concat(digits, F.regexp_extract(text, r"^[+-]?[0-9]*\.([0-9]*)", 1))
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    unreadable = F.when(exponent.startswith("-"), F.lit(-MOST_PLACES)).otherwise(F.lit(MOST_PLACES))
    places = F.coalesce(exponent.try_cast("int"), unreadable)
    places = F.greatest(F.least(places, F.lit(MOST_PLACES)), F.lit(-MOST_PLACES))
    point = F.greatest(F.length(digits) + places, F.lit(0))
    zeros = F.repeat(F.lit("0"), F.greatest(point - F.length(every), F.lit(0)))
    return F.regexp_replace(F.concat(F.substring(every, F.lit(1), point), zeros), "^0+", "")


def to_double_or_zero(c: Column | str) -> Column:
    """Read a decimal number as a double; anything else ('NaN', '1d', words, NULL) gives 0.0."""
    text = strip_spaces(_col(c).cast("string"))
    parsed = F.when(is_number_text(text), text.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def digits_to_long_or_zero(c: Column | str, data_type: DataType | None = None) -> Column:
    """Keep only the digits of text and read them as a whole number; nothing left gives 0.

    Numeric columns are not stripped (stripping '60.0' would give 600): they are
    truncated toward zero instead. Digit strings beyond the bigint range give 0.
    """
    col = _col(c)
    if isinstance(data_type, NumericType):
        return F.coalesce(col.try_cast("bigint"), F.lit(0).cast("bigint"))
    digits = strip_non_digits(col.cast("string"))
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def lower_text(c: Column | str) -> Column:
    """Lower-case text (Unicode rules), keeping spaces and NULL."""
    return F.lower(_col(c))


def upper_text(c: Column | str) -> Column:
    """Upper-case text (Unicode rules) without trimming."""
    return F.upper(_col(c))


def to_text(c: Column | str) -> Column:
    """Any value as text, NULL kept."""
    return _col(c).cast("string")


def parse_timestamp_ntz(c: Column | str, fmt: str = "yyyy-MM-dd", strict: bool = True) -> Column:
    """Parse text with an explicit pattern into a zone-less timestamp.

    NULL stays NULL. With ``strict`` any other text that does not match fails the job
    (also when ANSI mode is off); otherwise it becomes NULL.
    """
    col = _col(c)
    # Validity is tested with the lenient parser; only valid text reaches the strict,
    # zone-less parser, which therefore never raises on its own.
    valid = F.try_to_timestamp(col, F.lit(fmt)).isNotNull()
    parsed = F.to_timestamp_ntz(F.when(valid, col), F.lit(fmt))
    if not strict:
        return parsed
    message = F.concat(F.lit(f"cannot parse timestamp with pattern '{fmt}': "), col)
    return F.when(col.isNotNull() & ~valid, F.raise_error(message)).otherwise(parsed)


def coalesce_default(c: Column | str, default) -> Column:
    """The value, or ``default`` where it is NULL."""
    return F.coalesce(_col(c), F.lit(default))
