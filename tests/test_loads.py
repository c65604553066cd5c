"""Table loads and incremental jobs: partition overwrite, upserts, cell merges, file polls and
stream restarts, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from wharf.operators import cells
from wharf.plans import landing, ledger, stays
from wharf.streaming import topics

STAGING = ("num_hospitalisation BIGINT, id_patient BIGINT, identifiant_organisation STRING, code_diagnostic STRING, "
           "suite_diagnostic_consultation STRING, date_entree STRING, jour_hospitalisation INT, source_file STRING, "
           "line_no INT")


def stay_rows(spark, rows):
    return spark.createDataFrame(rows, STAGING)


def test_year_load_replaces_only_loaded_years(spark, scratch):
    first = stay_rows(spark, [
        (1, 10, "F1", "A123", None, "01/02/2019", 3, "a.csv", 2),
        (2, 11, "F1", "B1", None, "05/06/2020", 1, "a.csv", 3),
        (3, 12, "F2", "", None, "31/02/2020", 1, "a.csv", 4),  # impossible date: NULL year
    ])
    second = stay_rows(spark, [(4, 13, "F3", "C9", None, "07/07/2020", 2, "b.csv", 2)])
    name, path = "stays_load_case", os.path.join(scratch, "t")
    stays.write_stays(stays.load_stays(first), name, path)
    out = stays.write_stays(stays.load_stays(second), name, path)
    got = sorted((r.patient_id, r.year) for r in out.collect())
    assert got == [(10, 2019), (12, None), (13, 2020)]
    again = stays.write_stays(stays.load_stays(second), name, path)
    assert again.count() == 3


def test_upsert_any_grouping_gives_the_same_rows(spark, scratch):
    rows = [
        (1, 10, "F1", "A1", "x", "01/02/2019", 3, "f1.csv", 2),
        (1, 10, "F1", "A1", "y", "01/02/2020", 3, "f2.csv", 2),  # correction moves stay 1 to 2020
        (2, 11, "F2", "B1", None, "01/01/2018", 1, "f1.csv", 3),
        (2, 11, "F2", "B1", None, "01/01/2018", 1, "f1.csv", 3),  # exact repeat
        (None, 12, "F3", "C1", None, "01/01/2018", 1, "f1.csv", 4),  # no stay number: ignored
        (3, 13, "F3", "C2", None, "junk", 1, "f2.csv", 3),
    ]
    df = stay_rows(spark, rows)

    def apply(batches, label):
        name, path = f"current_{label}", os.path.join(scratch, label)
        stays.create_current_stay_table(spark, name, path)
        for i, files in enumerate(batches):
            batch = df.where(F.col("source_file").isin(files))
            stays.upsert_stay_batch(spark, name, batch, os.path.join(scratch, f"{label}_stage{i}"))
        return sorted(tuple(r) for r in spark.table(name).drop("year").collect())

    whole = apply([["f1.csv", "f2.csv"]], "whole")
    one_by_one = apply([["f1.csv"], ["f2.csv"]], "split")
    replayed = apply([["f1.csv"], ["f2.csv"], ["f1.csv"]], "replayed")
    assert whole == one_by_one == replayed
    assert [r[0] for r in whole] == [1, 2, 3]
    assert [r for r in whole if r[0] == 1][0][4] == "y"


def test_cell_import_sorts_a_bounded_number_of_cells_in_a_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(cells, "TASK_CELLS", 60)
    lines = [(f"r{i:03}", "2020-01-01", None, "Ro", "Toys", str(i), "Cash") for i in [*range(300), 7, 7]]
    purchases = spark.createDataFrame(lines, "row_key string, purchase_date string, purchase_time string, store string, "
                                             "product string, cost string, payment string")
    found = ledger.import_purchases(spark, purchases, f"{scratch}/bounded_cells", 3)
    tasks = found.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    assert len(tasks) > 20 and max(r["count"] for r in tasks) <= 180
    keys = [(r.row_key, r.qualifier) for r in found.collect()]
    assert keys == sorted(set(keys)) and len(keys) == 1800


def test_cells_put_is_independent_of_batching(spark):
    log = spark.createDataFrame([
        ("r1", "sales", "amount", 5, "$1.00", 1), ("r1", "sales", "amount", 7, "$2.00", 2),
        ("r1", "sales", "amount", 7, "$3.00", 3), ("r2", "customer", "name", 1, "", 4),
        ("r2", "customer", "name", 9, "Ann", 5), ("r3", "customer", "city", 2, "Lyon", 6),
    ], "row_key string, family string, qualifier string, version bigint, value string, put_id bigint")
    empty = log.where("false")
    whole = sorted(tuple(r) for r in cells.cells_put(empty, log).collect())
    stored = empty
    for ids in ([5, 2], [6, 1, 4], [3]):
        stored = cells.cells_put(stored, log.where(F.col("put_id").isin(ids)))
    assert sorted(tuple(r) for r in stored.collect()) == whole
    assert ("r1", "sales", "amount", 7, "$3.00", 3) in whole
    top2 = cells.cells_versions(log, 2).where("row_key = 'r1'").select("put_id", "version_rank").collect()
    assert sorted(tuple(r) for r in top2) == [(2, 2), (3, 1)]


def _write(root, rel, data, when):
    full = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as fh:
        fh.write(data)
    epoch = int(when.replace(tzinfo=dt.timezone.utc).timestamp())
    os.utime(full, (epoch, epoch))


def test_incremental_file_load_loads_each_version_once(spark, scratch):
    root, target, state = (os.path.join(scratch, n) for n in ("in", "lines", "state"))
    t1, t2 = dt.datetime(2020, 1, 1, 10, 0, 0), dt.datetime(2020, 1, 2, 10, 0, 0)
    # Made-up people lines: Latin-1 bytes, a header, CR endings and an empty line.
    _write(root, "/p/a.csv", b"id;nom;prenom;date_naissance\n1;Caf\xe9;Jo;01/02/2000\r\n\n", t1)
    _write(root, "/p/b.CSV", "2;Zoé;Al;2000-01-02\n".encode(), t1)
    log1 = landing.incremental_file_load(spark, root, target, state)
    assert sorted((r.path, r.lines, r.bytes) for r in log1.collect()) == [("/p/a.csv", 3, 49), ("/p/b.CSV", 1, 20)]
    again = landing.incremental_file_load(spark, root, target, state)
    assert again.count() == 2 and spark.read.parquet(target).count() == 4
    _write(root, "/p/a.csv", b"1;Dupont;Jo;01/02/2000\n", t2)
    log3 = landing.incremental_file_load(spark, root, target, state)
    assert log3.count() == 3 and spark.read.parquet(target).count() == 5
    for name in ("/_c.csv", "/.d.csv", "/empty.csv"):
        _write(root, name, b"" if "empty" in name else b"x\n", t2)
    for _ in range(2):
        log4 = landing.incremental_file_load(spark, root, target, state)
        assert log4.count() == 6 and spark.read.parquet(target).count() == 7


def test_people_file_flow_routes_and_skips_headers(spark, scratch):
    root, out, state = (os.path.join(scratch, n) for n in ("in", "out", "state"))
    t1 = dt.datetime(2021, 5, 1, 8, 0, 0)
    # Made-up people lines in mixed encodings and date formats.
    _write(root, "/x/a.csv", b"id;nom;prenom;date_naissance\n7;Caf\xe9;Jo;01/02/2000\r\nx8;A;B;2000-01-02;extra\n"
                             b"9;C\n\n", t1)
    _write(root, "/x/skip.CSV", b"5;Q;R;01/01/2001\n", t1)
    got = landing.ingest_people_files(spark, root, out, state)
    rows = sorted((r.line_no, r.route, r.id, r.nom, r.prenom, r.date_text) for r in got.collect())
    assert rows == [(2, "dmy", 7, "Café", "Jo", "01/02/2000"), (3, "iso", None, "A", "B", "2000-01-02"),
                    (4, "unmatched", 9, "C", None, None)]
    assert landing.ingest_people_files(spark, root, out, state).count() == 3


def test_topic_stream_restarts_without_double_counting(spark, scratch):
    folder, table, ckpt = (os.path.join(scratch, n) for n in ("topic", "counts", "ckpt"))
    ts = dt.datetime(2020, 1, 1)
    first = spark.createDataFrame([("lines", 0, 0, "k", "a b  a", ts), ("notes", 0, 0, None, "a", ts)],
                                  topics.TOPIC_SCHEMA)
    # The second value holds a no-break space, which stays inside its token.
    second = spark.createDataFrame([("lines", 0, 1, "k", "b\u00a0c a", ts), ("lines", 1, 0, None, None, ts)],
                                   topics.TOPIC_SCHEMA)
    first.write.mode("append").parquet(folder)
    topics.run(topics.stream_word_count(topics.read_topic_folder(spark, folder), table, ckpt))
    time.sleep(1)
    second.write.mode("append").parquet(folder)
    topics.run(topics.stream_word_count(topics.read_topic_folder(spark, folder), table, ckpt))
    topics.run(topics.stream_word_count(topics.read_topic_folder(spark, folder), table, ckpt))
    got = {r.word: r["count"] for r in spark.read.parquet(table).collect()}
    assert got == {"a": 3, "b": 1, "b\u00a0c": 1}


def test_update_mode_word_count_matches_complete(spark, scratch):
    folder = os.path.join(scratch, "topic")
    ts = dt.datetime(2020, 1, 1)
    rows = [("lines", 0, i, None, v, ts) for i, v in enumerate(["a b", "b c", " c  c ", None, ""])]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], topics.TOPIC_SCHEMA).write.mode("append").parquet(folder)
        if i % 2:
            topics.run(topics.stream_word_count(topics.read_topic_folder(spark, folder, 1),
                                                os.path.join(scratch, "upd"), os.path.join(scratch, "ck1"),
                                                output_mode="update"))
    topics.run(topics.stream_word_count(topics.read_topic_folder(spark, folder, 1), os.path.join(scratch, "upd"),
                                        os.path.join(scratch, "ck1"), output_mode="update"))
    got = {r.word: r["count"] for r in topics.current_word_counts(spark, os.path.join(scratch, "upd")).collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_failed_poll_is_invisible_and_reloaded(spark, scratch):
    root, target, state = (os.path.join(scratch, n) for n in ("in", "lines", "state"))
    t1, t2 = dt.datetime(2020, 3, 1, 9, 0, 0), dt.datetime(2020, 3, 2, 9, 0, 0)
    _write(root, "/a.csv", b"1;A;B;01/01/2000\n2;C;D;02/02/2000\n", t1)

    def crash(lines, load_id):
        raise RuntimeError("simulated failure before commit")

    try:
        landing.poll_versions(spark, root, target, state, process=crash)
    except RuntimeError:
        pass
    assert landing.load_log(spark, state).count() == 0
    _write(root, "/b.csv", b"3;E;F;03/03/2000\n", t2)
    landing.poll_versions(spark, root, target, state)
    lines = landing.loaded_lines(spark, target, state)
    assert sorted(r.line_no for r in lines.collect()) == [1, 1, 2]
    assert landing.load_log(spark, state).count() == 2


def test_readmissions_ignore_repeated_lines(spark):
    d = dt.date
    rows = [
        (d(2020, 1, 1), d(2020, 1, 5), 1, "F1", "A1", 2020),
        (d(2020, 1, 1), d(2020, 1, 5), 1, "F1", "A1", 2020),   # the same stay delivered twice
        (d(2020, 2, 4), d(2020, 2, 6), 1, "F2", "A1", 2020),   # 30 days after discharge: readmission
        (d(2020, 3, 10), d(2020, 3, 12), 1, "F2", "A1", 2020),  # 33 days later: not one
        (d(2020, 1, 1), d(2019, 12, 1), 2, "F1", "A1", 2020),   # ends before it starts
        (d(2020, 1, 3), None, 2, "F1", "A1", 2020),             # no discharge date: not counted
    ]
    df = spark.createDataFrame(rows, "in_date date, out_date date, patient_id bigint, facility_id string, "
                                     "diagnosis_id string, year int")
    got = {(r.facility_id, r.year): (r.stays, r.readmitted) for r in stays.stay_readmissions(df).collect()}
    assert got == {("F1", 2020): (3, 2), ("F2", 2020): (2, 0)}


def test_warehouse_loads_keep_other_years_and_are_found_again(spark, scratch):
    register = spark.createDataFrame([("F1", "Clinic", "75001"), ("F2", "", "999")],
                                     "identifiant_organisation string, raison_sociale_site string, code_postal string")
    departments = spark.createDataFrame([("75", "Paris")], "code string, region string")
    first = stay_rows(spark, [(1, 10, "F1", "A123", None, "01/02/2019", 3, "a.csv", 2), (2, 11, "F1", "B1", None, "05/06/2020", 1, "a.csv", 3)])
    second = stay_rows(spark, [(3, 12, "F2", "B9", None, "07/07/2020", 2, "b.csv", 2)])
    spark.sql("CREATE DATABASE IF NOT EXISTS load_case")

    def report(staging):
        tables = stays.load_warehouse(spark, staging, register, departments, scratch, "load_case")
        return sorted(tuple(r) for r in stays.warehouse_load_report(tables).collect())

    report(first)
    expected = [("diagnoses", "B", 1, 1), ("facilities", "Paris", 1, 2), ("facilities", "Unknown", 1, 2),
                ("hospitalisations", "2019", 1, 2), ("hospitalisations", "2020", 1, 2)]
    assert report(second) == expected == report(second)
    assert sorted((r.patient_id, r.source_file) for r in spark.table("load_case.hospitalisations").collect()) == [(10, "a.csv"), (12, "b.csv")]
    spark.sql("DROP TABLE load_case.hospitalisations")  # another session's catalog doesn't know the table yet
    assert report(second) == expected
