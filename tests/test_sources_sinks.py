"""Sources and sinks round trips on small rows built here."""

from __future__ import annotations

import os

import pytest

from wharf import sinks, sources
from wharf.plans import landing
from wharf.sources import files

# Made-up people rows with odd text (separator inside a field, empty and padded names).
ROWS = [(1, "Dupont", "é;x", None), (2, "", " lead", "01/02/2000"), (3, None, "trail ", "2000-01-02")]
SCHEMA = "id bigint, nom string, prenom string, date_naissance string"


def test_catalog_tables(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2020), (2, "b", 2021)], "id int, v string, year int")
    assert sinks.save_table(df, "cat_case", os.path.join(scratch, "cat"), partition_by=["year"]) == 2
    sinks.insert_append(spark.createDataFrame([("c", 2022, 3)], "v string, year int, id int"), "cat_case")
    assert spark.table("cat_case").count() == 3
    sinks.overwrite_partitions(spark.createDataFrame([(9, "z", 2020)], "id int, v string, year int"), "cat_case")
    assert sorted((r.id, r.year) for r in spark.table("cat_case").collect()) == [(2, 2021), (3, 2022), (9, 2020)]
    sinks.insert_overwrite(spark.createDataFrame([(7, "q", 2023)], "id int, v string, year int"), "cat_case")
    assert [(r.id, r.year) for r in spark.table("cat_case").collect()] == [(7, 2023)]
    t = sinks.create_and_insert(spark, "case_db", "people", "id INT, name STRING", [(1, "x"), (2, None)],
                                os.path.join(scratch, "people"))
    assert t.count() == 2
    sinks.write_bucketed(df, "bucket_case", os.path.join(scratch, "bucket"), key="v", sort="id", buckets=4)
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED bucket_case").collect()}
    assert desc.get("Num Buckets") == "4" and "v" in desc.get("Bucket Columns", "")


def test_upsert_keeps_untouched_rows(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, seq int")
    changes = spark.createDataFrame([(2, "b2", 2), (3, "c", 2), (None, "n", 9), (2, "old", 0)],
                                    "k int, v string, seq int")
    out = sorted(tuple(r) for r in sinks.upsert(target, changes, ["k"], ["seq"]).collect())
    assert out == [(1, "a", 1), (2, "b2", 2), (3, "c", 2)]


def test_listing_names_every_file(spark, scratch):
    names = ["/.b.csv", "/_a.csv", "/deep/er/_x/.y.csv", "/empty.csv", "/UPPER.CSV"]
    for name in names:
        os.makedirs(os.path.dirname(scratch + name), exist_ok=True)
        with open(scratch + name, "w") as fh:
            fh.write("" if "empty" in name else "x")
    listed = sources.file_inventory(spark, scratch)
    assert sorted((r.path, r.size) for r in listed.collect()) == sorted((n, int("empty" not in n)) for n in names)
    assert sorted(r.path for r in sources.file_inventory(spark, scratch, glob="*.csv").collect()) == sorted(names[:4])
    assert {r.path for r in sources.file_inventory(spark, scratch, recursive=False).collect()} == set(names) - {names[2]}


@pytest.mark.parametrize("block", [1, 2, 7, 50, 1 << 20])
def test_lines_of_files_read_in_blocks(spark, scratch, monkeypatch, block):
    bodies = [b"", b"\n", b"a", b"a\n", b"\n\na\n\n", b"one\ntwo\r\n" + b"long" * 30 + b"\n\nend", b"caf\xe9\n\xff\n" * 9]
    for at, body in enumerate(bodies):
        with open(os.path.join(scratch, f"{at}.txt"), "wb") as fh:
            fh.write(body)
    monkeypatch.setattr(files, "PIECE_BYTES", 5)
    versions = landing.list_versions(spark, scratch)
    got = sorted((r.path, r.line_no, bytes(r.content)) for r in files.file_lines(spark, scratch, versions, block).collect())
    assert got == [(f"/{at}.txt", number, line) for at, body in enumerate(bodies)
                   for number, line in enumerate(body.split(b"\n")[:-1] if body.endswith(b"\n") or not body else body.split(b"\n"), 1)]
    versions.persist().count()
    os.utime(os.path.join(scratch, "2.txt"), (1, 1))
    with pytest.raises(Exception, match="changed while it was read"):
        files.file_lines(spark, scratch, versions.where("path = '/2.txt'")).collect()
