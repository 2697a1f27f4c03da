"""Applying user Python code to a column, batched through Arrow.

Built-in functions are always preferred; this is for logic that has no built-in form.
The function sees one pandas Series per Arrow batch and is only called on non-NULL
values, so NULL stays NULL.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def map_column(fn: Callable[[object], object], return_type: DataType | str) -> Callable[[Column], Column]:
    """Turn a per-value function into a vectorised column function."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        present = values.notna()
        out = pd.Series([None] * len(values), index=values.index, dtype=object)
        if present.any():
            out[present] = values[present].map(fn)
        return out

    def column_fn(c: Column | str) -> Column:
        return apply(F.col(c) if isinstance(c, str) else c)

    return column_fn
