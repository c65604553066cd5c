"""Cell-store jobs: bulk import of till lines, applying a write log, reads and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import cells
from wharf.session import read_table, work_path

PURCHASE_CELLS = {"date": "purchase_date", "time": "purchase_time", "town": "store", "product": "product",
                  "price": "cost", "payment": "payment"}
LEDGER_COLUMNS = ["customer:name", "customer:city", "customer:email", "customer:tel", "sales:product",
                  "sales:amount", "sales:discount"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING, put_id BIGINT"


def import_purchases(spark: SparkSession, purchases: DataFrame, path: str, load_version: int) -> DataFrame:
    """Replace the cell table at ``path`` with one 'cf' cell per purchase field, every cell at
    ``load_version``; return the table in row-key byte order."""
    imported = cells.cells_import(purchases, "row_key", "cf", PURCHASE_CELLS, load_version)
    tasks = cells.sort_tasks(spark, purchases.count() * len(PURCHASE_CELLS))
    cells.store_cells(imported, path, tasks)
    return cells.in_key_order(spark.read.parquet(path), tasks)


def apply_write_log(spark: SparkSession, stored_path: str | None, log: DataFrame, out_path: str) -> DataFrame:
    """Merge a batch of cell writes into the stored current cells and store the result."""
    if stored_path is None:
        stored = spark.createDataFrame([], CELL_SCHEMA)
    else:
        stored = spark.read.parquet(stored_path)
    merged = cells.cells_put(stored.select(*log.columns), log)
    cells.store_cells(merged, out_path, cells.sort_tasks(spark, stored.count() + log.count()))
    return spark.read.parquet(out_path)


def _log(spark, d):
    return read_table(spark, d, "ledger_cells").select("row_key", "family", "qualifier", "version", "value", "put_id")


def cells_import_job(spark: SparkSession, source_dir: str, load_version: int = 1) -> DataFrame:
    return import_purchases(spark, read_table(spark, source_dir, "purchases"), work_path(spark, "cells"), load_version)


def cells_put_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the whole write log to an empty cell table."""
    return apply_write_log(spark, None, _log(spark, source_dir), work_path(spark, "cells_current"))


def cells_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    current = cells.current_cells(_log(spark, source_dir))
    return cells.cells_scan(current, LEDGER_COLUMNS)


def cells_get_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current cells of the row keys ending in '00' (the key set is derived from the log)."""
    log = _log(spark, source_dir)
    keys = log.select("row_key").where(F.col("row_key").endswith("00")).distinct()
    return cells.cells_get(cells.current_cells(log), keys).select("row_key", "family", "qualifier", "version", "value")


def cells_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = cells.cells_versions(_log(spark, source_dir), 3)
    return out.select("put_id", "row_key", "family", "qualifier", "version", "value",
                      F.col("version_rank").cast("int"))


def cells_row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cells.cells_row_count(_log(spark, source_dir))


def cells_sum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cells.cells_sum(cells.current_cells(_log(spark, source_dir)), "sales", "amount")
