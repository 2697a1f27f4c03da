"""Column-level steps: selecting, renaming, dropping, stamping and typing by name.

Column names in the sources carry spaces, slashes, dots and brackets, so every
reference goes through :func:`col`, which backtick-quotes the name. Wide changes are
built as one ``select`` so whole-stage code generation sees a single projection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from ..session import at_text, resolve_at
from ..sources.catalog import quote_name

# The values pandas' CSV reader turns into missing values by default: the empty
# string and these tokens, matched against the whole field, case-sensitively.
MISSING_VALUE_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingColumnError(ValueError):
    """A column that a step must drop or read is not in the frame."""


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever punctuation it holds."""
    return F.col(quote_name(name))


def select_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the listed source columns, in order, under their new names."""
    return df.select(*[col(src).alias(dst) for src, dst in mapping])


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`MissingColumnError` unless every name is a column (exact match)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"columns not found: {missing}; available: {df.columns}")


def drop_columns_strict(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, failing if any of them is absent."""
    require_columns(df, names)
    drop = set(names)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def drop_columns_if_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    drop = set(names)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def normalize_column_names(df: DataFrame, old: str = " ", new: str = "_") -> DataFrame:
    """Replace ``old`` by ``new`` in every column name, keeping case.

    Two columns that would end up with the same name are an error.
    """
    names = [c.replace(old, new) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would merge columns: {names}")
    return df.select(*[col(c).alias(n) for c, n in zip(df.columns, names)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old-to-new mapping; other columns are kept."""
    require_columns(df, mapping.keys())
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])


def audit_stamp_text(df: DataFrame, at: dt.datetime | None = None, column: str = "extracted_at") -> DataFrame:
    """Append the load time as UTC text 'yyyy-MM-dd HH:mm:ss', one value for all rows."""
    return df.select(*[col(c) for c in df.columns if c != column], F.lit(at_text(resolve_at(at))).alias(column))


def audit_stamp(df: DataFrame, at: dt.datetime | None = None, column: str = "extracted_at") -> DataFrame:
    """Append the load time as a timestamp, one value for all rows."""
    stamp = F.lit(resolve_at(at)).cast(TimestampType())
    return df.select(*[col(c) for c in df.columns if c != column], stamp.alias(column))


def null_missing_tokens(
    df: DataFrame,
    tokens: Sequence[str] = MISSING_VALUE_TOKENS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Turn empty strings and whole-value missing tokens into NULL in string columns.

    This is what a CSV round trip through pandas does to text, applied as one
    projection without writing CSV. Other text (' ', '-', 'Tidak ada') is kept.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    token_list = [""] + list(tokens)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name in targets:
            c = F.when(c.isin(token_list), F.lit(None).cast(StringType())).otherwise(c).alias(f.name)
        out.append(c)
    return df.select(*out)


def replace_sentinel(df: DataFrame, token: str, replacement: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace cells that are exactly ``token`` by ``replacement`` in text columns.

    All string columns by default, or the listed ones; other columns and other text
    are kept. One projection over the whole frame.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    out = []
    for name in df.columns:
        c = col(name)
        if name in targets:
            c = F.when(c == F.lit(token), F.lit(replacement)).otherwise(c).alias(name)
        out.append(c)
    return df.select(*out)


@dataclass(frozen=True)
class NameRule:
    """Type columns whose name contains ``marker`` with ``convert``."""

    marker: str
    convert: Callable[[Column], Column]


def cast_by_name(
    df: DataFrame,
    rules: Sequence[NameRule],
    default: Callable[[Column], Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert every column by the first rule whose marker occurs in its name.

    Columns matching no rule get ``default`` (or stay as they are); ``keep`` names are
    never converted. All conversions form one projection.
    """
    out = []
    for name in df.columns:
        c = col(name)
        if name not in keep:
            rule = next((r for r in rules if r.marker in name), None)
            if rule is not None:
                c = rule.convert(c)
            elif default is not None:
                c = default(c)
        out.append(c.alias(name))
    return df.select(*out)
