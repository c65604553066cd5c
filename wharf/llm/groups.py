"""Group results for every member of a group, also when one group holds a third of all rows."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.session import work_path
from wharf.sinks.tables import session_setting

RUNS = 64
BATCH_BYTES = "16m"  # of the texts and sets that a Python worker holds at a time
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that this process stored


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the checkpoint folder and read from there, with the shuffle files behind it let go.

    Spark deletes shuffle files once the driver's JVM has collected the plans that own them, which a
    driver with little to do puts off for long; asking for a collection keeps an operator of many steps
    from holding the files of all its steps at once.  :func:`release` deletes the table itself.
    """
    spark = df.sparkSession
    folder = work_path(spark, "step")
    with session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        df.write.parquet(folder)
    spark.sparkContext._jvm.System.gc()
    kept = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[kept] = folder
    return kept


def release(*steps: DataFrame) -> None:
    """Delete the files of stored tables that nothing reads any more."""
    for step in steps:
        path = step.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(step))
        path.getFileSystem(step.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_of(identifier: str, runs: int = RUNS) -> Column:
    """The run (0 to runs - 1) that a row belongs to, from its identifier alone, so that a lost task's
    repetition puts it in the same one."""
    return F.pmod(F.xxhash64(F.col(identifier)), F.lit(runs)).cast("int")


def with_group(rows: DataFrame, keys: list[str], run: str, partial: list[Column], total: list[Column]) -> DataFrame:
    """``rows`` with the ``total`` aggregates of their group.

    ``partial`` aggregates each (run, keys) first; ``total`` aggregates those per key.  The totals
    return through the partial rows, so rows meet them on (run, keys): the largest group is spread
    over all runs in every shuffle.
    """
    parts = rows.groupBy(run, *keys).agg(*partial)
    totals = parts.groupBy(*keys).agg(*total)
    back = parts.select(run, *keys).join(totals, keys)
    return rows.join(back, [run, *keys])


def looked_up(rows: DataFrame, keys: list[str], run: str, table: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``table`` holds for their keys.

    The table meets the distinct (run, keys) first and the rows on (run, keys) after that, so a key that a
    third of all rows have is spread over all runs.
    """
    return rows.join(rows.select(run, *keys).distinct().join(table, keys), [run, *keys])
