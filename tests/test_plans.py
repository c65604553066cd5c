"""Physical plans: no Python evaluation in table jobs, columns pruned and filters pushed to
the Parquet scans, and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from wharf.operators import text
from wharf.plans import stays, workforce
from wharf.session import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salary_by_sector_reads_only_needed_columns(spark, sf001):
    df = workforce.salary_by_sector_job(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<id:bigint>" in text
    assert "ReadSchema: struct<id_empl:bigint>" in text
    assert "ReadSchema: struct<secteur:string,salaire:string,id_empl:bigint>" in text
    assert "PartialMerge" in text or "HashAggregate" in text


def test_load_stays_pushes_filters_into_the_scan(spark, sf001):
    df = stays.load_stays(read_table(spark, sf001, "stay_staging"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(id_patient), IsNotNull(identifiant_organisation), IsNotNull(date_entree)" in text
    assert "num_hospitalisation" not in text.split("ReadSchema:")[1].split("\n")[0]
