"""Bounded, repeatable samples to learn from, and the fold that stays out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(identifier: Column, folds: int = 5) -> Column:
    """True for the fold that no model learns from, by CRC-32 of the identifier as text."""
    return F.coalesce(F.crc32(identifier.cast("string").cast("binary")) % folds == 0, F.lit(False))


def bounded_sample(docs: DataFrame, usable: DataFrame, limit: int) -> DataFrame:
    """``docs`` joined with the at most ``limit`` rows of ``usable`` whose doc_id hashes lowest.

    ``usable`` has doc_id and a label; only the chosen rows are broadcast, so their size is bounded.
    """
    chosen = usable.orderBy(F.xxhash64("doc_id"), *usable.columns).limit(limit)
    return docs.join(F.broadcast(chosen), "doc_id")
