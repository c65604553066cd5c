"""Record-level helpers: JSON objects, stable record names, byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields_to_json(*cols: str) -> Column:
    """The chosen fields as one compact JSON object, in the given order, NULL fields left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"})


def stable_name(prefix: str, suffix: str, *parts: Column) -> Column:
    """``prefix`` + lower-case hex SHA-256 of the parts joined by '|' + ``suffix``.

    Equal inputs give equal names on every run, unlike a random uuid."""
    return F.concat(F.lit(prefix), F.sha2(F.concat_ws("|", *parts), 256), F.lit(suffix))


def timestamp_text(c: Column | str) -> Column:
    """TIMESTAMP as 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def decode_mixed(content: Column | str) -> Column:
    """Bytes → text: UTF-8 when valid, else Latin-1; one trailing carriage return removed."""
    b = _col(content)
    text = F.when(F.is_valid_utf8(b), F.decode(b, "UTF-8")).otherwise(F.decode(b, "ISO-8859-1"))
    return F.regexp_replace(text, "\r\\z", "")


def is_latin1(content: Column | str) -> Column:
    """True when the bytes are not valid UTF-8 (so they were read as Latin-1)."""
    return ~F.is_valid_utf8(_col(content))


def repair_mojibake(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 ('RÃ©union' → 'Réunion').

    The text is re-encoded as Latin-1; when that is lossless, yields valid UTF-8 and changes
    the text, the UTF-8 reading is returned, else the text as it is."""
    t = _col(c)
    raw = F.encode(F.when(t.rlike(r"^[\x00-\xFF]*\z"), t), "ISO-8859-1")  # other letters can't come from such a mistake
    lossless = F.decode(raw, "ISO-8859-1") == t
    fixed = F.decode(raw, "UTF-8")
    return F.when(lossless & F.is_valid_utf8(raw) & (fixed != t), fixed).otherwise(t)
