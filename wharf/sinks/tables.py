"""Catalog table loads: save, insert, overwrite, dynamic partition overwrite, buckets, upsert."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of a block and restore the previous value."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
               mode: str = "overwrite", verify: bool = True) -> int | None:
    """Save as a catalog table at an explicit path, refresh it, and (optionally) check it.

    The check counts the rows flowing into the write with an observed metric (no extra
    job over the input) and compares it with the saved table's row count; a mismatch
    raises.  Returns the saved row count when checked."""
    spark = df.sparkSession
    written = Observation(f"save_{name}")
    if verify:
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    w = df.write.mode(mode).format(fmt).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    spark.catalog.refreshTable(name)
    if not verify:
        return None
    saved = spark.table(name).count()
    expected = written.get["rows"]
    if mode == "overwrite" and saved != expected:
        raise RuntimeError(f"table {name} holds {saved} rows after writing {expected}")
    return saved


def create_table(spark: SparkSession, name: str, schema: str, path: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = ()) -> None:
    """CREATE TABLE … USING fmt at an explicit path (no Hive support needed)."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}{parts} LOCATION '{path}'")


def create_and_insert(spark: SparkSession, db: str, table: str, schema: str, rows: Sequence[tuple],
                      path: str, fmt: str = "parquet") -> DataFrame:
    """Create a database and a typed table, insert literal rows, and return the table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    create_table(spark, f"{db}.{table}", schema, path, fmt)
    if rows:
        spark.createDataFrame(list(rows), schema).write.insertInto(f"{db}.{table}")
    return spark.table(f"{db}.{table}")


def insert_append(df: DataFrame, table: str) -> None:
    """Append a result to a table; columns are taken by the table's order, by name."""
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the whole table (a repeatable full reload)."""
    cols = df.sparkSession.table(table).columns
    with session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "static"):
        df.select(*cols).write.insertInto(table, overwrite=True)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` and keep every other partition.

    ``insertInto`` ignores the writer option, so the session setting is switched to
    dynamic around the call.  Rows are rebalanced by the partition columns first so each
    partition is written by few tasks, and a partition holding a large share of the rows
    is split by adaptive execution rather than written by one task."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    part_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    out = df.select(*cols)
    if part_cols:
        out = out.hint("rebalance", *part_cols)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        out.write.insertInto(table, overwrite=True)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders written by path, then refresh cached file listings."""
    spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, sort: str, buckets: int = 64,
                   fmt: str = "parquet") -> None:
    """Save a catalog table bucketed by ``key`` and sorted by ``sort`` inside each bucket.

    Later joins and aggregations on ``key`` with a table bucketed the same way skip the
    shuffle; the per-bucket sort lets readers of one key skip row groups."""
    (df.write.mode("overwrite").format(fmt).option("path", path)
     .bucketBy(buckets, key).sortBy(sort).saveAsTable(table))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``target``: per key, the last row by ``order`` wins.

    Rows of ``target`` whose key does not appear in ``changes`` pass through untouched
    (a left-anti join), so only keys present in the batch are shuffled through the
    ranking; rows with a NULL key are ignored."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    changes = changes.where(not_null)
    latest = latest_per_key(changes, keys, order)
    touched = target.join(latest.select(*keys).distinct(), list(keys), "left_semi")
    untouched = target.join(latest.select(*keys), list(keys), "left_anti")
    merged = latest_per_key(touched.unionByName(latest), keys, order)
    return untouched.unionByName(merged)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (an aggregate, pre-combined before the shuffle).

    Rows tied on ``order`` are ordered by their remaining columns (NULL lowest), so the pick
    is deterministic."""
    value_cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols if c not in order])
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_struct).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]).select(*df.columns)


def rank_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Window form of :func:`latest_per_key` (row_number = 1), for callers who need ties visible."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
