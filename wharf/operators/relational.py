"""Relational helpers: joins, windows, sorts, top-k and set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns: ``{new_name: existing_column}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add columns from Column objects or SQL expression text."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true (NULL is not true)."""
    return df.where(predicate)


def require_fields(df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a NULL in ``not_null`` or a NULL/'' in ``not_empty`` (no trimming)."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_empty:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types; values that do not convert become NULL.

    Numbers are checked as strict numerals first (so '12d', 'NaN', '7,5' and 'DI' are NULL,
    not 12.0 or NaN); other types go through ``try_cast``."""
    from wharf.functions.numbers import INTEGER_NUMERAL, to_double

    out = {}
    for name, typ in types.items():
        t = typ.lower()
        text = F.col(name).cast("string")
        if t in ("double", "float"):
            out[name] = to_double(text).cast(t)
        elif t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            out[name] = F.when(text.rlike(INTEGER_NUMERAL), F.trim(text)).try_cast(t)
        else:
            out[name] = F.col(name).try_cast(t)
    return df.withColumns(out)


def route_by_content(df: DataFrame, col: str, rules: Mapping[str, str], name: str = "route",
                     unmatched: str = "unmatched") -> DataFrame:
    """Label rows by whole-text regex rules; a row matching several rules appears once per
    rule, a row matching none (NULL included) once with ``unmatched``."""
    hits = F.filter(F.array(*[F.when(F.col(col).rlike(p), F.lit(label)) for label, p in rules.items()]),
                    lambda x: x.isNotNull())
    route = F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(unmatched)))
    return df.withColumn(name, F.explode(route))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL in any column."""
    return df.na.drop("any")


def join_inner(frames: Sequence[DataFrame], keys: Sequence[Sequence[str] | str]) -> DataFrame:
    """Chain inner joins; ``keys[i]`` joins ``frames[i+1]`` (same-named key columns)."""
    out = frames[0]
    for frame, key in zip(frames[1:], keys):
        out = out.join(frame, key, "inner")
    return out


def join_lookup_default(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: str,
                        value: str, default: str, alias: str | None = None) -> DataFrame:
    """Left lookup on a computed key; misses (and NULL keys) get ``default``."""
    lk = "_lookup_key"
    right = lookup.select(F.col(right_key).alias(lk), F.col(value).alias("_lookup_value"))
    out = df.withColumn(lk, left_key).join(right, lk, "left")
    return out.withColumn(alias or value, F.coalesce(F.col("_lookup_value"), F.lit(default))).drop(lk, "_lookup_value")


def join_anti(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows with no parent; NULL keys never match, so they are included."""
    return fact.join(dim.select(F.col(dim_key).alias("_dim_key")).distinct(),
                     F.col(fact_key) == F.col("_dim_key"), "left_anti")


def join_full_outer(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Full outer join that keeps one merged key column; no other column may be in both.

    It is an inner join and the rows that each side has alone.  Adaptive execution splits a busy key of
    these joins over several tasks, which it can't do in a full join, and rows without a key, which match
    nothing, aren't shuffled at all."""
    alone = [side.where(F.col(key).isNotNull()).join(other.select(key).distinct(), key, "left_anti").unionByName(
        side.where(F.col(key).isNull())) for side, other in ((a, b), (b, a))]
    return a.join(b, key).unionByName(alone[0], allowMissingColumns=True).unionByName(alone[1], allowMissingColumns=True)


def join_suffixed(a: DataFrame, b: DataFrame, key: str, suffixes: tuple[str, str] = ("_x", "_y"),
                  how: str = "inner") -> DataFrame:
    """Join that suffixes clashing non-key columns on both sides."""
    clash = (set(a.columns) & set(b.columns)) - {key}
    a2 = a.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    b2 = b.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return a2.join(b2, key, how)


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]], how: str = "inner") -> DataFrame:
    """Join a fact to several dimensions on natural keys: ``(dim, fact_key, dim_key)`` each.

    A dimension with several rows per key multiplies fact rows, as a plain join does."""
    out = fact
    for i, (dim, fact_key, dim_key) in enumerate(dims):
        k = f"_dim{i}_key"
        d = dim.withColumnRenamed(dim_key, k)
        out = out.join(d, F.col(fact_key) == F.col(k), how).drop(k)
    return out


def join_enrich(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Left join that adds the reference's columns (works for a stream against a static table)."""
    return df.join(reference, key, "left")


def first_per_key(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Value of each key's earliest row by ``order`` (even if that value is NULL).

    An aggregate (``min_by`` over a struct so NULL order keys sort first), which combines
    partially before the shuffle instead of sorting every row of a key."""
    o = F.struct(F.col(order).isNotNull(), F.col(order))
    return df.groupBy(key).agg(F.min_by(F.col(value), o).alias(value))


def rank_in_group(df: DataFrame, key: str, order: Column, name: str = "rank") -> DataFrame:
    """Rank within each group; ties share a rank and leave gaps."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(key).orderBy(order)))


def dense_rank_in_group(df: DataFrame, key: str, order: Column, name: str = "dense_rank") -> DataFrame:
    """Rank within each group without gaps."""
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(key).orderBy(order)))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global sort on several keys in mixed directions (range-partitioned)."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Preview of ``n`` rows (unordered)."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a unique tie-breaker belongs in ``order``).

    Runs as a partial top-k in every task, so only k rows per task reach the final step;
    the rank is numbered over those k rows only."""
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name, then distinct rows."""
    return union_all(frames).distinct()


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str = "id") -> DataFrame:
    """Number the rows 1, 2, ... in a total order of the natural key.

    Deterministic regardless of partitioning.  A global ``row_number`` needs one ordered
    pass, so use it for bounded dimensions; :func:`hash_key` suits large ones."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def dense_surrogate_key(df: DataFrame, order: Sequence[Column], name: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in a total order without moving the data into one task.

    The rows are range-sorted and checkpointed to the reliable checkpoint folder; each
    sorted partition's size gives its offset (a table with one row per partition, so its
    broadcast is bounded by the partition count), and a row's id is its partition's offset
    plus its position inside the partition."""
    from wharf.session import cut_lineage

    sorted_rows = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                              .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = sizes.select("_pid", "_base", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    out = sorted_rows.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_base") + 1).cast("bigint")).drop(
        "_pid", "_mid", "_base", "_offset")


def hash_key(*cols: str, name: str = "id") -> Column:
    """Stable 64-bit key from a NULL-safe encoding of the natural key columns."""
    enc = F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))
    return F.conv(F.substring(F.sha2(enc, 256), 1, 15), 16, 10).cast("bigint").alias(name)


def constant_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (such as totals) to every row.

    The one-row side is broadcast; its size is one row by construction."""
    return df.join(F.broadcast(one_row), how="inner")


def sql_over_view(spark, frames: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register frames as temporary views by name, then run SQL over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
