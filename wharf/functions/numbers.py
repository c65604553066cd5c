"""Numeric cleaning as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral with '.' as decimal mark, optional sign and exponent, surrounded by
# optional white space.  Decimal commas, 'NA', 'DI', 'NR', 'NaN' and '' do not match.
DECIMAL_NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# An optional sign and digits only, surrounded by optional white space.
INTEGER_NUMERAL = r"^\s*[+-]?[0-9]+\s*\z"
# Money text: digits with an optional '.' and one or two decimals, nothing else.
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]{1,2})?\z"
# Currency text: optional '$', digits optionally grouped in threes by ',', optional '.dd'.
CURRENCY_AMOUNT = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_number(c: Column | str) -> Column:
    """First run of ASCII digits of a text, as INT ('31 500' → 31, 'inconnu' → NULL)."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def to_double(c: Column | str) -> Column:
    """Strict decimal numeral → DOUBLE; anything else → NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMERAL), F.trim(c)).try_cast("double")


def to_int(c: Column | str) -> Column:
    """Sign and digits only → INT; anything else (or out of range) → NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_NUMERAL), F.trim(c)).try_cast("int")


def plain_amount(c: Column | str, precision: int = 20) -> Column:
    """Money text with at most two decimals → DECIMAL(precision, 2); else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_AMOUNT), c).try_cast(f"decimal({precision},2)")


def currency_amount(c: Column | str, precision: int = 20) -> Column:
    """'$2,350.00' / '415.20' → DECIMAL; '415.20 USD', 'n/a', '' → NULL."""
    c = _col(c)
    return F.when(c.rlike(CURRENCY_AMOUNT), F.regexp_replace(c, r"[$,]", "")).try_cast(
        f"decimal({precision},2)"
    )


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero, as SQL ``round`` does."""
    return F.round(_col(c), digits)


def round_measure(c: Column | str, digits: int = 2, half_even: bool = False) -> Column:
    """Round to ``digits`` decimals: half away from zero (SQL ``round``) or half to even."""
    return F.bround(_col(c), digits) if half_even else F.round(_col(c), digits)


def exact_mean_rounded(c: Column | str, digits: int = 2, scale: int = 10) -> Column:
    """Aggregate: mean rounded half away from zero, computed in decimal arithmetic.

    Summing doubles in task order can land a mean that is exactly half-way (64.715) a hair
    below or above it; a decimal sum makes the tie, and so the rounding, exact.  A group with a
    value too large for such a decimal gets the mean of its doubles instead."""
    x = _col(c).try_cast(f"decimal({10 + scale},{scale})")
    exact = F.round(F.avg(x), digits).cast("double")
    return F.when(F.count(x) == F.count(_col(c)), exact).otherwise(F.round(F.avg(_col(c).cast("double")), digits))


def keep_numeric(c: Column | str) -> Column:
    """Predicate: the text parses as a strict decimal numeral."""
    return to_double(c).isNotNull()
