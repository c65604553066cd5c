"""Store sales: totals per store and month from till lines, and sales joined with clicks.

Money is summed as DECIMAL so totals are exact; cost text that is not a plain amount is
counted as invalid instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.functions import iso_month, plain_amount
from wharf.operators.relational import top_k
from wharf.session import read_table
from wharf.sources import scan_csv_schema

PURCHASE_FIELDS = "purchase_date STRING, purchase_time STRING, store STRING, product STRING, cost STRING, payment STRING"


def read_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    """Till lines as tab-separated text with six fields (date, time, store, product, cost, payment)."""
    return scan_csv_schema(spark, path, PURCHASE_FIELDS, sep="\t", header=False)


def sales_by_store(purchases: DataFrame) -> DataFrame:
    """Exact total of valid costs, lines and invalid lines per store (exact text; NULL is a store)."""
    amount = plain_amount("cost")
    return purchases.groupBy("store").agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)").alias("total"),
        F.count(F.lit(1)).alias("lines"), F.count_if(amount.isNull()).alias("invalid_lines"))


def store_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Sales per store and calendar month with the change from the store's previous month.

    Lines are aggregated per (store, month) first; the change window then runs over one row
    per store and month, never over raw lines."""
    amount = plain_amount("cost")
    monthly = purchases.groupBy("store", iso_month("purchase_date").alias("month")).agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)").alias("total"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("store", F.col("month").isNull()).orderBy("month")
    change = F.when(F.col("month").isNotNull(), F.col("total") - F.lag("total").over(w))
    return monthly.select("store", "month", "total", "lines", change.cast("decimal(21,2)").alias("change"))


def top_stores(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the largest total sales (ties by store, NULL last)."""
    totals = sales_by_store(purchases)
    top = top_k(totals, [F.col("total").desc(), F.col("store").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "store", "total")


def sales_with_clicks(events: DataFrame) -> DataFrame:
    """Per (user, day): clicks, purchases and purchase value, for user-days with both.

    Purchases and clicks are both aggregated to (user, day) in one pass; no event-level
    join is needed."""
    day = F.to_date("ts")
    is_click, is_buy = F.col("event_type") == "click", F.col("event_type") == "purchase"
    g = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
         .groupBy("user_id", day.alias("day"))
         .agg(F.count_if(is_click).alias("clicks"), F.count_if(is_buy).alias("purchases"),
              F.sum(F.when(is_buy, F.col("value"))).alias("purchase_value")))
    return g.where((F.col("clicks") >= 1) & (F.col("purchases") >= 1))


def store_monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_monthly_sales(read_table(spark, source_dir, "purchases"))


def top_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_stores(read_table(spark, source_dir, "purchases"))


def sales_with_clicks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_with_clicks(read_table(spark, source_dir, "events"))
