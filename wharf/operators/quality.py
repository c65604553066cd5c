"""Data-quality profiles and audits, each a single distributed aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.operators.relational import constant_join


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type, non-NULL count, missing count and percent.

    One aggregation over the table computes every column's count; '' is not missing."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"),
                 (F.col("_total") - F.col(f"_nn{i}")).alias("missing"),
                 F.try_divide(F.lit(100.0) * (F.col("_total") - F.col(f"_nn{i}")), F.col("_total")).alias("missing_pct"))
        for i, f in enumerate(fields)
    ]
    return one.select(F.inline(F.array(*rows)))


def all_present(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return cond


def completeness(df: DataFrame) -> DataFrame:
    """Total, complete (no NULL anywhere) and incomplete rows, and the complete percent."""
    one = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(all_present(df.columns)).alias("complete_rows"))
    return one.select("total_rows", "complete_rows", (F.col("total_rows") - F.col("complete_rows")).alias("incomplete_rows"),
                      F.try_divide(F.lit(100.0) * F.col("complete_rows"), F.col("total_rows")).alias("complete_pct"))


def duplicate_profile(df: DataFrame, keys: Mapping[str, Sequence[str]], whole_rows: str = "duplicate_rows") -> DataFrame:
    """Surplus copies of whole rows and of each key (first copies do not count; NULL is a group).

    ``keys`` maps an output name to the key columns.  Each count is a grouped count with
    partial aggregation, so a key holding many rows costs no more than any other."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    out = constant_join(total, distinct_rows).select((F.col("_total") - F.col("_distinct")).alias(whole_rows))
    for name, cols in keys.items():
        surplus = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(name),
            F.count(F.lit(1)).alias(f"_{name}_groups"))
        out = constant_join(out, surplus)
    return out


def orphan_report(fact: DataFrame, relations: Mapping[str, tuple[str, DataFrame, str]], sample: int = 10) -> DataFrame:
    """Per relation: fact rows with no parent (NULL keys included) and up to ``sample``
    smallest distinct missing keys.

    Each relation is a left-anti join (the parent keys are de-duplicated first), then a
    count and a bounded top-``sample`` over the distinct orphan keys."""
    parts = []
    for name, (fact_key, dim, dim_key) in relations.items():
        keys = dim.select(F.col(dim_key).alias("_k")).distinct()
        orphans = fact.select(F.col(fact_key).alias("_f")).join(keys, F.col("_f") == F.col("_k"), "left_anti")
        n = orphans.agg(F.count(F.lit(1)).alias("orphans"))
        smallest = (orphans.where(F.col("_f").isNotNull()).distinct().orderBy("_f").limit(sample)
                    .agg(F.sort_array(F.collect_list("_f")).alias("sample")))
        parts.append(constant_join(n, smallest).select(F.lit(name).alias("relation"), "orphans", "sample"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_date_ranges(start: str, end: str) -> Column:
    """Reason a row's date range is invalid, or NULL when it is fine."""
    return (F.when(F.col(start).isNull(), F.lit("no_" + start))
            .when(F.col(end).isNull(), F.lit("no_" + end))
            .when(F.col(end) < F.col(start), F.lit("ends_before_start")))


def reconcile_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of several tables side by side, one ``(name, rows)`` row each."""
    parts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_quarantine(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed`` (names of failed rules, in order) and ``valid``.  A rule fails when its
    check is false or NULL."""
    checks = [F.when(~F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in rules.items()]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def outliers(df: DataFrame, col: str, k: float = 2.0) -> DataFrame:
    """Rows whose ``col`` lies more than ``k`` sample standard deviations from the mean, with z.

    The mean and deviation are one aggregated row broadcast to the scan."""
    stats = df.agg(F.avg(col).alias("_mean"), F.stddev_samp(col).alias("_sd"))
    z = F.try_divide(F.col(col) - F.col("_mean"), F.col("_sd"))
    return (constant_join(df, stats)
            .where(F.col(col).isNotNull() & F.col("_sd").isNotNull() & (F.col("_sd") > 0)
                   & (F.abs(F.col(col) - F.col("_mean")) > k * F.col("_sd")))
            .withColumn("z", z).drop("_mean", "_sd"))


def box_fences(df: DataFrame, col: str, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Rows outside the box-plot fences ``[q1 - k*IQR, q3 + k*IQR]`` of ``col``, with the
    fences.  Quartiles come from a bounded-memory sketch in one aggregation."""
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), [0.25, 0.75], accuracy).alias("_q"))
    fences = q.select((F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("low_fence"),
                      (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("high_fence"))
    return constant_join(df, fences).where((F.col(col) < F.col("low_fence")) | (F.col(col) > F.col("high_fence")))


def source_file_counts(df: DataFrame, run_id: str, predicates: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows per source file of a file-backed DataFrame (from the scan's file metadata), tagged
    with ``run_id``, plus a count per named predicate: a per-load audit."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in (predicates or {}).items()]
    return (df.withColumn("_source_file", F.col("_metadata.file_name")).groupBy("_source_file").agg(*aggs)
            .withColumnRenamed("_source_file", "source_file").withColumn("run_id", F.lit(run_id)))
