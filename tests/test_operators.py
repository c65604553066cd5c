"""Generic operators on small rows built here: typing, routing, joins, keys, windows, UDFs,
streams and audits."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wharf.operators import quality, relational, text
from wharf.operators.udf import apply_udf
from wharf.sinks.tables import session_setting
from wharf.streaming.emit import stream_emit, stream_files


def test_coerce_types(spark):
    df = spark.createDataFrame([("12", "7,5", "2020-01-02"), (" 3 ", "1e2", "31/02/2020"), ("1.0", "NaN", None)],
                               "a string, b string, c string")
    out = relational.coerce_types(df, {"a": "int", "b": "double", "c": "date"}).collect()
    assert [(r.a, r.b, str(r.c) if r.c else None) for r in out] == [
        (12, None, "2020-01-02"), (3, 100.0, None), (None, None, None)]


def test_route_by_content(spark):
    df = spark.createDataFrame([("09/11/1990",), ("9/1/1990",), ("1990-01-02",), ("x",), (None,)], "d string")
    rules = {"padded": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "loose": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"}
    got = sorted((r.d or "", r.route) for r in relational.route_by_content(df, "d", rules).collect())
    assert got == [("", "unmatched"), ("09/11/1990", "loose"), ("09/11/1990", "padded"), ("1990-01-02", "unmatched"),
                   ("9/1/1990", "loose"), ("x", "unmatched")]


def test_join_star_and_anti(spark):
    fact = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "x")], "id int, k1 string, k2 string")
    d1 = spark.createDataFrame([("a", "A"), ("a", "A2"), ("b", "B")], "k1 string, n1 string")
    d2 = spark.createDataFrame([("x", "X")], "k2 string, n2 string")
    inner = relational.join_star(fact, [(d1, "k1", "k1"), (d2, "k2", "k2")])
    assert sorted((r.id, r.n1, r.n2) for r in inner.collect()) == [(1, "A", "X"), (1, "A2", "X")]
    left = relational.join_star(fact, [(d1, "k1", "k1"), (d2, "k2", "k2")], how="left")
    assert left.count() == 4
    orphans = relational.join_anti(fact, d1, "k1", "k1")
    assert sorted(r.id for r in orphans.collect()) == [3]


def test_dense_surrogate_key_matches_row_number(spark):
    rows = [(f"k{i % 37:03d}", i % 5 if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b int").distinct().repartition(7)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = relational.dense_surrogate_key(df, order, "id").collect()
    expected = sorted(((r.a, r.b) for r in got), key=lambda t: (t[0], t[1] is not None, t[1] or 0))
    assert sorted(r.id for r in got) == list(range(1, len(got) + 1))
    by_id = [(r.a, r.b) for r in sorted(got, key=lambda r: r.id)]
    assert by_id == expected


def test_first_per_key_and_ranks(spark):
    df = spark.createDataFrame([("a", None, "n0"), ("a", 1, "n1"), ("b", 2, None), ("b", 3, "n3")],
                               "k string, o int, v string")
    first = {r.k: r.v for r in relational.first_per_key(df, "k", "o", "v").collect()}
    assert first == {"a": "n0", "b": None}
    ranked = relational.dense_rank_in_group(relational.rank_in_group(df, "k", F.col("o").desc_nulls_last()), "k",
                                            F.col("o").desc_nulls_last())
    assert sorted((r.k, r.o, r["rank"], r.dense_rank) for r in ranked.collect() if r.k == "b") == [
        ("b", 2, 2, 2), ("b", 3, 1, 1)]


def test_box_fences_and_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 21)) + [100]], "v double")
    out = [r.v for r in quality.box_fences(df, "v").collect()]
    assert out == [100.0]
    z = quality.outliers(df, "v", 2.0).collect()
    assert [r.v for r in z] == [100.0]


def test_apply_udf_is_vectorized(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")

    def double_it(s: pd.Series) -> pd.Series:
        return s * 2

    got = [r.result for r in apply_udf(df, double_it, "long", ["x"]).orderBy("x").collect()]
    assert got == [None, 2, 4]


def test_text_tokenizers(spark):
    # Made-up lines with tabs, double spaces, no-break spaces and a CRLF.
    df = spark.createDataFrame([("a\tb  a c\r\n",), ("",), (None,), ("  B b",)], "value string")
    words = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert words == {"a": 1, "b": 2, "a c": 1, "B": 1}
    tabs = {r.token: r["count"] for r in text.token_count(df, "\t").collect()}
    assert tabs == {"a": 1, "b  a c\r\n": 1, "  B b": 1}
    top = [(r["rank"], r.word, r["count"]) for r in text.top_words(df, 2).collect()]
    assert top == [(1, "b", 3), (2, "a c", 1)]


def test_stream_emit_and_source_file_counts(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name, body in [("one.txt", "x y\nx\n"), ("two.txt", "y\n")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    lines = stream_files(spark, folder, "text")
    counts = text.word_count(lines)
    q = stream_emit(counts, "complete", "available", sink="memory", queryName="emit_case",
                    checkpoint=os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    assert {r.word: r["count"] for r in spark.table("emit_case").collect()} == {"x": 2, "y": 2}
    audit = quality.source_file_counts(spark.read.text(folder), "run-1", {"has_x": F.col("value").contains("x")})
    assert sorted((r.source_file, r.rows, r.has_x, r.run_id) for r in audit.collect()) == [
        ("one.txt", 2, 2, "run-1"), ("two.txt", 1, 0, "run-1")]


def test_tune_for_scale_only_fills_gaps(spark):
    from wharf.session import tune_for_scale

    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = {}
    try:
        applied = tune_for_scale(spark, total_cores=4, input_bytes=10 * (256 << 20))
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 12
        assert all(spark.conf.get(k) == v for k, v in applied.items())
    finally:
        for key in applied:
            if key != "spark.sql.shuffle.partitions":
                spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_full_join_splits_a_busy_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    a = spark.range(60000).select(F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    b = spark.createDataFrame([(1, "one"), (-5, "other"), (None, "none")], "k long, y string")
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        joined = relational.join_full_outer(a.repartition(8), b, "k").withColumn("task", F.spark_partition_id()).toPandas()
    plain = a.join(b, "k", "full").toPandas()
    order = ["k", "x", "y"]
    assert joined[order].sort_values(order).reset_index(drop=True).equals(plain[order].sort_values(order).reset_index(drop=True))
    assert joined[joined["k"] == 1]["task"].nunique() > 1 and joined[joined["k"].isna()]["task"].nunique() > 1
