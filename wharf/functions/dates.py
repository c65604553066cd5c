"""Date cleaning as native Column expressions (no Python per row, ANSI-safe)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes accepted by the date readers.
DMY_FLEXIBLE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DMY_PADDED = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = "dd/MM/yyyy", shape: str | None = DMY_PADDED) -> Column:
    """Text in one strict day-first format → DATE; anything else (including impossible
    calendar dates such as 31/02) → NULL.  ``shape`` is a whole-text regex checked first so
    that the parser never sees partial matches."""
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def normalize_dates(c: Column | str) -> Column:
    """Mixed birth-date text → DATE.

    Accepts day/month/4-digit-year with '/' (one or two digits for day and month) and
    ISO ``yyyy-MM-dd``; only real calendar dates.  Padding spaces, '-' separated day-first
    text, junk, '' and NULL give NULL."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(DMY_FLEXIBLE), F.try_to_date(c, "d/M/yyyy")),
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")),
    )


def add_days(date: Column | str, days: Column | str) -> Column:
    """Discharge date = admission date + length of stay (NULL if either is NULL)."""
    return F.date_add(_col(date), _col(days).cast("int"))


def year_of(date: Column | str) -> Column:
    """Calendar year of a DATE, as INT."""
    return F.year(_col(date))


def iso_month(c: Column | str) -> Column:
    """``yyyy-MM`` of an ISO date text when it is a real date, else NULL."""
    c = _col(c)
    return F.when(F.try_to_date(F.when(c.rlike(ISO_DATE), c), "yyyy-MM-dd").isNotNull(), F.substring(c, 1, 7))


def completed_years(birth: Column | str, as_of: Column | str) -> Column:
    """Completed years between two dates; a birthday falling on ``as_of`` counts."""
    b, a = _col(birth), _col(as_of)
    years = F.year(a) - F.year(b)
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
