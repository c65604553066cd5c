"""Code and label cleaning as native Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters, untrimmed and case kept (NULL stays NULL, '' stays '')."""
    return F.substring(_col(c), 1, n)


def clean_label(c: Column | str) -> Column:
    """Trim leading and trailing space characters."""
    return F.trim(_col(c))


def postal_department(c: Column | str) -> Column:
    """French postal code → department code.

    NULL or under 2 characters → NULL; '200'/'201' → '2A'; other '20' → '2B' (Corsica);
    '97'/'98' → first 3 characters (overseas); otherwise the first 2.  No trimming or padding."""
    p = _col(c)
    return (
        F.when(p.isNull() | (F.length(p) < 2), F.lit(None).cast("string"))
        .when(p.startswith("200") | p.startswith("201"), F.lit("2A"))
        .when(p.startswith("20"), F.lit("2B"))
        .when(p.startswith("97") | p.startswith("98"), F.substring(p, 1, 3))
        .otherwise(F.substring(p, 1, 2))
    )


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map codes to labels; unknown codes and NULL become ``default``."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, F.lit(label))) if expr is None else expr.when(c == code, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def extract_fields(c: Column | str, patterns: Mapping[str, str], matched: str | None = "matched") -> dict[str, Column]:
    """One column per regex (its first group, NULL when the pattern does not match), plus a
    ``matched`` flag that is true when every pattern matched."""
    c = _col(c)
    out = {}
    every = F.lit(True)
    for name, pattern in patterns.items():
        hit = F.coalesce(c.rlike(pattern), F.lit(False))
        out[name] = F.when(hit, F.regexp_extract(c, pattern, 1))
        every = every & hit
    if matched:
        out[matched] = every
    return out


def split_field(c: Column | str, sep: str, position: int) -> Column:
    """1-based field of a delimited text, NULL when the text has fewer fields."""
    parts = F.split(_col(c), _escape(sep), -1)
    return F.when(F.size(parts) >= position, F.element_at(parts, position))


def _escape(sep: str) -> str:
    import re

    return re.escape(sep)
