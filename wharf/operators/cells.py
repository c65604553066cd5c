"""A versioned wide-column cell store kept as a long Parquet table.

A cell is ``(row_key, family, qualifier)``; every write adds a version.  The store is a
table ``(row_key, family, qualifier, version, value[, put_id])`` range-partitioned and
sorted by ``row_key`` so key lookups skip files and row groups by min/max statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.functions.numbers import currency_amount
from wharf.operators.relational import constant_join

CELL = ["row_key", "family", "qualifier"]
TASK_CELLS = 1_000_000


def cells_import(df: DataFrame, row_key: str, family: str, mapping: Mapping[str, str], version: int) -> DataFrame:
    """Delimited rows → cells: one cell per mapped field (``{qualifier: column}``) under
    ``family``, every cell at ``version``; values as text, NULL as ''.

    Identical source lines give identical cells; :func:`store_cells` keeps one of each."""
    pairs = ", ".join(f"'{q}', coalesce(cast(`{c}` as string), '')" for q, c in mapping.items())
    long = df.selectExpr(f"`{row_key}` as row_key", f"stack({len(mapping)}, {pairs}) as (qualifier, value)")
    return long.select("row_key", F.lit(family).alias("family"), "qualifier",
                       F.lit(version).cast("bigint").alias("version"), "value")


def sort_tasks(spark: SparkSession, cells: int) -> int:
    """Into how many tasks to deal this many cells for sorting: one per core at least, and so many that a task's
    memory doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-cells // TASK_CELLS))


def in_key_order(cells: DataFrame, partitions: int) -> DataFrame:
    """All cells in byte order of their keys, sorted in ``partitions`` tasks."""
    return cells.repartitionByRange(partitions, *CELL).sortWithinPartitions(*CELL)


def store_cells(cells: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the cell table at ``path``, range-partitioned and sorted by row key.

    Without an explicit count the range exchange uses the session's shuffle partitions and
    adaptive execution merges small ranges by their compressed size, which says little about the
    memory that sorting takes; :func:`sort_tasks` gives a count that bounds it.  The
    range exchange also clusters every cell key, so the de-duplication of cells runs inside
    it without a second shuffle."""
    ranged = cells.repartitionByRange(partitions, "row_key") if partitions else cells.repartitionByRange("row_key")
    (ranged.dropDuplicates(CELL).sortWithinPartitions(*CELL).write.mode("overwrite").parquet(path))


def current_cells(writes: DataFrame) -> DataFrame:
    """The current value of each cell: the write with the greatest version, then put_id.

    A ``max_by`` aggregate, combined inside each task before the shuffle, so a cell with
    many versions never needs all of them in one place."""
    others = [c for c in writes.columns if c not in CELL]
    order = F.struct(F.col("version"), F.col("put_id")) if "put_id" in writes.columns else F.col("version")
    best = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_w")
    return writes.groupBy(*CELL).agg(best).select(*CELL, *[F.col(f"_w.{c}").alias(c) for c in others])


def cells_put(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of writes into the stored current cells; the newest write wins.

    Stored cells that the batch does not touch pass through a left-anti join unchanged.
    The result is the same for any split of a write log into batches, in any order."""
    changes = changes.select(*stored.columns)
    touched = current_cells(changes)
    keep = stored.join(touched.select(*CELL), CELL, "left_anti")
    contenders = stored.join(touched.select(*CELL), CELL, "left_semi").unionByName(touched)
    return keep.unionByName(current_cells(contenders))


def cells_get(cells: DataFrame, keys: DataFrame | Sequence[str], column: str | None = None) -> DataFrame:
    """Cells of a set of row keys, optionally one ``family:qualifier`` column only.

    A literal list becomes a pushed-down ``IN`` filter; a key table becomes a semi join."""
    if isinstance(keys, DataFrame):
        out = cells.join(keys.select(F.col(keys.columns[0]).alias("row_key")).distinct(), "row_key", "left_semi")
    else:
        out = cells.where(F.col("row_key").isin(list(keys)))
    if column:
        family, qualifier = column.split(":", 1)
        out = out.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return out


def cells_scan(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wide rows: one column ``family_qualifier`` per requested ``family:qualifier``, in byte
    order of the row key.  A conditional aggregation (a pivot with explicit values)."""
    aggs = []
    for col in columns:
        family, qualifier = col.split(":", 1)
        match = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(match, F.col("value"))).alias(f"{family}_{qualifier}"))
    return cells.groupBy("row_key").agg(*aggs).orderBy("row_key")


def cells_versions(writes: DataFrame, n: int = 3) -> DataFrame:
    """Keep the newest ``n`` versions of every cell (ties on version ordered by put_id).

    ``row_number() <= n`` lets Spark insert a per-task group limit before the shuffle, so
    at most ``n`` writes per cell and task are exchanged."""
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc(), F.col("put_id").desc())
    return writes.withColumn("version_rank", F.row_number().over(w)).where(F.col("version_rank") <= n)


def cells_row_count(writes: DataFrame) -> DataFrame:
    """Rows (distinct row keys), cells and writes of a cell log."""
    rows = writes.select("row_key").distinct().agg(F.count(F.lit(1)).alias("rows"))
    cells = writes.select(*CELL).distinct().agg(F.count(F.lit(1)).alias("cells"))
    n = writes.agg(F.count(F.lit(1)).alias("writes"))
    return constant_join(constant_join(rows, cells), n)


def cells_sum(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Exact total of currency-text values of one column, with counts of read and skipped cells."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    amount = currency_amount(F.col("value"))
    return col.agg(F.coalesce(F.sum(amount), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total"),
                   F.count(amount).alias("amounts"), F.count_if(amount.isNull()).alias("skipped"))
