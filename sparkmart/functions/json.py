"""JSON decoding and encoding of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Timestamps in JSON text: UTC, ISO-8601 with milliseconds and a Z suffix.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def json_decode(c: Column | str, schema: StructType) -> Column:
    """Decode JSON object text into a struct of ``schema``'s fields.

    Keys match exactly (case counts) and absent keys or JSON nulls give NULL fields.
    Text that is NULL, empty, malformed, not a JSON object or followed by other text
    gives NULL in every field: a malformed object is never partly decoded. String
    fields take the text of any JSON value.
    """
    col = F.col(c) if isinstance(c, str) else c
    with_corrupt = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType(), True)])
    parsed = F.from_json(col, with_corrupt, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", **_STRICT})
    # The reader stops at the end of the first value, so text after the object would
    # pass unnoticed; an object's text must also end with its closing brace.
    framed = col.rlike(r"(?s)^\s*\{.*\}\s*$")
    # Inside a list, a second object or a stray brace makes the text malformed or the list longer.
    alone = F.size(F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<map<string,string>>", _STRICT)) == 1
    valid = parsed.isNotNull() & parsed[_CORRUPT].isNull() & framed & F.coalesce(alone, F.lit(False))
    return F.struct(
        *[F.when(valid, parsed[f.name]).alias(f.name) for f in schema.fields]
    )


def json_encode(*cols: Column | str) -> Column:
    """Encode the given columns as one JSON object, in order, writing NULLs as ``null``.

    Timestamps become UTC ISO-8601 text with milliseconds (truncated) and a Z suffix.
    """
    struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.to_json(
        struct,
        {
            "ignoreNullFields": "false",
            "timestampFormat": JSON_TIMESTAMP_FORMAT,
            "timeZone": "UTC",
        },
    )
