"""Applying a user's own Python function to a table, the vectorized way.

The library's operators never use Python per row; this is for callers whose logic has no
native equivalent.  The function receives pandas Series in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_udf(df: DataFrame, fn: Callable[..., pd.Series], return_type: str, cols: Sequence[str],
              name: str = "result") -> DataFrame:
    """Add column ``name`` = ``fn(*cols)`` evaluated as a vectorized pandas UDF."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))
