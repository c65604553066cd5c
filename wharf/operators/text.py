"""Text counting jobs: word and token counts, top words.

Tokens are exploded from a native ``split`` and counted with a grouped count, so frequent
words are combined inside each task before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Word separators: space, tab, line feed, carriage return and form feed (not the no-break space).
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def tokens(c: Column, pattern: str, keep_empty: bool = False) -> Column:
    """Array of pieces of ``c`` split on regex ``pattern``; empty pieces dropped unless kept."""
    parts = F.split(c, pattern, -1)
    return parts if keep_empty else F.filter(parts, lambda t: t != "")


def flat_map_rows(df: DataFrame, array_expr: Column, name: str) -> DataFrame:
    """One row per element of ``array_expr`` (the mapper role)."""
    return df.select(F.explode(array_expr).alias(name))


def reduce_by_key(df: DataFrame, key: str, value: str | None = None, name: str = "count") -> DataFrame:
    """Associative sum per key (a count when ``value`` is None), combined map-side."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(key).agg(agg.alias(name))


def word_count(lines: DataFrame, col: str = "value", name: str = "word") -> DataFrame:
    """Occurrences of each whitespace-separated token; case and punctuation kept."""
    words = flat_map_rows(lines.where(F.col(col).isNotNull()), tokens(F.col(col), WORD_SEPARATORS), name)
    return reduce_by_key(words, name)


def token_count(lines: DataFrame, delimiter: str = " ", col: str = "value", name: str = "token") -> DataFrame:
    """Occurrences of each token split on one literal delimiter; empty pieces dropped."""
    pieces = flat_map_rows(lines.where(F.col(col).isNotNull()), tokens(F.col(col), re.escape(delimiter)), name)
    return reduce_by_key(pieces, name)


def top_words(lines: DataFrame, k: int = 3, col: str = "value") -> DataFrame:
    """The ``k`` most frequent lower-cased words; among equal counts the greater word first."""
    lowered = lines.select(F.lower(F.col(col)).alias(col))
    counts = word_count(lowered, col)
    order = [F.col("count").desc(), F.col("word").desc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")
