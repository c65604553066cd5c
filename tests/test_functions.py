"""Column cleaning functions on hand-written rows, odd cases included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from wharf.functions import (code_prefix, completed_years, currency_amount, decode_mixed, exact_mean_rounded, extract_number,
                             fields_to_json, is_latin1, iso_month, normalize_dates, parse_date, plain_amount,
                             postal_department, stable_name, timestamp_text, to_double, to_int)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_normalize_dates(spark):
    cases = {
        "09/11/1990": dt.date(1990, 11, 9), "9/1/1990": dt.date(1990, 1, 9), "1990-11-09": dt.date(1990, 11, 9),
        "31/02/2019": None, "2019-02-30": None, "09-11-1990": None, " 09/11/1990": None, "09/11/1990 ": None,
        "": None, None: None, "junk": None, "29/02/2020": dt.date(2020, 2, 29), "29/02/2019": None,
        "09/11/19900": None, "1990-1-09": None,
    }
    rows = one_col(spark, list(cases)).select("v", normalize_dates("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_parse_date_strict(spark):
    cases = {"01/02/2019": dt.date(2019, 2, 1), "1/2/2019": None, "2019-02-01": None, "31/02/2019": None,
             "": None, None: None, "01-02-2019": None}
    rows = one_col(spark, list(cases)).select("v", parse_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_extract_number(spark):
    cases = {"31500euro/an": 31500, "28000 eur": 28000, "31 500": 31, "inconnu": None, None: None, "": None,
             "abc123def456": 123, "99999999999": None, "007": 7}
    rows = one_col(spark, list(cases)).select("v", extract_number("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == cases


def test_strict_numerals(spark):
    doubles = {"12.5": 12.5, " 7 ": 7.0, "-1e3": -1000.0, ".5": 0.5, "5.": 5.0, "7,5": None, "DI": None,
               "NR": None, "NA": None, "": None, None: None, "NaN": None, "12d": None, "Infinity": None}
    rows = one_col(spark, list(doubles)).select("v", to_double("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == doubles
    ints = {"12": 12, " +3 ": 3, "-4": -4, "12.0": None, "1e2": None, "": None, "99999999999": None}
    rows = one_col(spark, list(ints)).select("v", to_int("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == ints


def test_amounts(spark):
    from decimal import Decimal

    plain = {"12.50": Decimal("12.50"), "7": Decimal("7.00"), "3.1": Decimal("3.10"), "1,200.00": None,
             "": None, "N/A": None, "-": None, "12.5.0": None, " 4.00": None, "4.123": None, None: None}
    rows = one_col(spark, list(plain)).select("v", plain_amount("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == plain
    cur = {"$2,350.00": Decimal("2350.00"), "415.20": Decimal("415.20"), "415.20 USD": None, "n/a": None,
           "": None, "$12": Decimal("12.00"), "1,23.00": None, "12345": Decimal("12345.00"), "$1.5": None}
    rows = one_col(spark, list(cur)).select("v", currency_amount("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == cur


def test_postal_department(spark):
    cases = {"75001": "75", "20000": "2A", "20167": "2A", "20200": "2B", "97411": "974", "98000": "980",
             "1000": "10", "7": None, "": None, None: None, " 7500": " 7"}
    rows = one_col(spark, list(cases)).select("v", postal_department("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_code_prefix_keeps_case_and_spaces(spark):
    cases = {" i21x": " i21", "I21 ": "I21 ", "A1": "A1", "": "", None: None}
    rows = one_col(spark, list(cases)).select("v", code_prefix("v", 4).alias("p")).collect()
    assert {r.v: r.p for r in rows} == cases


def test_iso_month_and_age(spark):
    rows = one_col(spark, ["2020-02-29", "2019-02-29", "2020-1-01", None]).select(
        "v", iso_month("v").alias("m")).collect()
    assert {r.v: r.m for r in rows} == {"2020-02-29": "2020-02", "2019-02-29": None, "2020-1-01": None, None: None}
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),), (dt.date(1999, 12, 31),)], "b date")
    ages = df.select("b", completed_years("b", F.lit(dt.date(2025, 1, 1))).alias("a")).collect()
    assert {r.b: r.a for r in ages} == {dt.date(2000, 1, 1): 25, dt.date(2000, 1, 2): 24, dt.date(1999, 12, 31): 25}


def test_decode_mixed(spark):
    # Made-up byte strings: UTF-8, Latin-1, ASCII with CR, empty.
    raw = [bytearray("café".encode()), bytearray(b"caf\xe9"), bytearray(b"abc\r"), bytearray(b""),
           bytearray(b"x\r\r")]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    rows = df.select(decode_mixed("b").alias("t"), is_latin1("b").alias("l")).collect()
    assert [(r.t, r.l) for r in rows] == [("café", False), ("café", True), ("abc", False), ("", False),
                                          ("x\r", False)]


def test_fields_to_json_and_stable_name(spark):
    # Made-up people rows, one with mis-decoded text and a quote.
    df = spark.createDataFrame([(1, "Dupont", None, "01/02/2000"), (2, "Ã©\"q", "é", None)],
                               "id bigint, nom string, prenom string, date_naissance string")
    js = [r.j for r in df.select(fields_to_json("id", "nom", "prenom", "date_naissance").alias("j")).collect()]
    assert js == ['{"id":1,"nom":"Dupont","date_naissance":"01/02/2000"}', '{"id":2,"nom":"Ã©\\"q","prenom":"é"}']
    ts = dt.datetime(2020, 1, 2, 3, 4, 5)
    named = spark.createDataFrame([("/a/b.csv", ts, 7)], "path string, modified timestamp_ntz, line_no int").select(
        stable_name("people_", ".json", F.col("path"), timestamp_text("modified"), F.col("line_no").cast("string"))
        .alias("n")).first().n
    expected = "people_" + hashlib.sha256(b"/a/b.csv|2020-01-02 03:04:05.000000|7").hexdigest() + ".json"
    assert named == expected


def test_extract_fields_with_matched_flag(spark):
    from wharf.functions import extract_fields

    # Made-up people records.
    df = one_col(spark, ["12;Dupont;Jo", "x;Y", None])
    cols = extract_fields("v", {"id": r"^([0-9]+);", "nom": r"^[^;]*;([^;]*)"})
    rows = df.select("v", *[c.alias(n) for n, c in cols.items()]).collect()
    assert {r.v: (r.id, r.nom, r.matched) for r in rows} == {
        "12;Dupont;Jo": ("12", "Dupont", True), "x;Y": (None, "Y", False), None: (None, None, False)}


def test_line_breaks_and_foreign_letters(spark):
    """A final line break is no part of an amount, and letters outside Latin-1 are left alone."""
    from wharf.functions.numbers import plain_amount
    from wharf.functions.records import repair_mojibake

    rows = spark.createDataFrame([("12.00", "RÃ©union"), ("12.00\n", "Cœur"), (None, None)], "a string, t string")
    got = rows.select(plain_amount("a").cast("string").alias("a"), repair_mojibake("t").alias("t")).collect()
    assert [tuple(r) for r in got] == [("12.00", "Réunion"), (None, "Cœur"), (None, None)]


def test_exact_mean_keeps_large_values(spark):
    rows = [("tie", 64.71), ("tie", 64.72), ("large", 2e10), ("large", 4e10), ("large", None), ("none", None)]
    got = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_mean_rounded("x").alias("m"))
    assert {r.k: r.m for r in got.collect()} == {"tie": 64.72, "large": 3e10, "none": None}
