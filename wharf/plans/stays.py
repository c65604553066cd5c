"""Hospital-stay warehouse: staging extracts → facility and diagnosis dimensions and a
year-partitioned stay fact, with audits.

Staging rows are dirty (mixed date formats, empty ids, repeated lines, corrections in
later files).  The loads keep native Column expressions end to end, so every step stays
inside whole-stage code generation; the audits are single aggregations and anti-joins.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.functions import add_days, code_prefix, fields_to_json, parse_date, postal_department, year_of
from wharf.operators.quality import invalid_date_ranges, orphan_report
from wharf.operators.relational import constant_join, top_k
from wharf.sinks.tables import latest_per_key, overwrite_partitions, recover_partitions, session_setting, write_bucketed
from wharf.session import checkpoint_root, path_exists, read_table, work_path

STAY_COLUMNS = ["in_date", "out_date", "patient_id", "facility_id", "diagnosis_id", "year"]
FACILITY_COLUMNS = [
    "adresse", "cedex", "code_commune", "code_postal", "commune", "complement_destinataire",
    "complement_point_geographique", "email", "enseigne_commerciale_site", "finess_etablissement_juridique",
    "finess_site", "identifiant_organisation", "indice_repetition_voie", "mention_distribution", "numero_voie",
    "pays", "raison_sociale_site", "siren_site", "siret_site", "telecopie", "telephone", "telephone_2",
    "type_voie", "voie",
]
UNKNOWN_REGION = "Unknown"


# --------------------------------------------------------------------------- dimensions and fact

def load_facilities(staging: DataFrame, departments: DataFrame) -> DataFrame:
    """Facility dimension ``(id, name, region)``.

    Distinct (id, name, postal code) triples with a non-empty id and a non-NULL name; the
    region is looked up from the postal code's department, 'Unknown' when it has none."""
    kept = staging.where(F.col("identifiant_organisation").isNotNull() & (F.col("identifiant_organisation") != "")
                         & F.col("raison_sociale_site").isNotNull())
    triples = kept.select("identifiant_organisation", "raison_sociale_site", "code_postal").distinct()
    lookup = departments.select(F.col("code").alias("_dept"), F.col("region").alias("_region"))
    joined = triples.withColumn("_dept", postal_department("code_postal")).join(lookup, "_dept", "left")
    return joined.select(F.col("identifiant_organisation").alias("id"), F.col("raison_sociale_site").alias("name"),
                         F.coalesce(F.col("_region"), F.lit(UNKNOWN_REGION)).alias("region"))


def load_stays(staging: DataFrame) -> DataFrame:
    """Stay fact rows: strict dd/MM/yyyy admission date (unparsable dates stay, as NULL),
    discharge = admission + length of stay, 4-character diagnosis id, the extract file the line
    came from, admission year."""
    kept = staging.where(F.col("id_patient").isNotNull() & F.col("identifiant_organisation").isNotNull()
                         & F.col("date_entree").isNotNull() & (F.col("date_entree") != ""))
    in_date = parse_date("date_entree", "dd/MM/yyyy")
    return kept.select(
        in_date.alias("in_date"),
        add_days(in_date, F.col("jour_hospitalisation")).alias("out_date"),
        F.col("id_patient").alias("patient_id"),
        F.col("identifiant_organisation").alias("facility_id"),
        code_prefix("code_diagnostic", 4).alias("diagnosis_id"),
        F.col("source_file"),
        year_of(in_date).alias("year"),
    )


def load_diagnoses(staging: DataFrame) -> DataFrame:
    """Diagnosis dimension ``(id, name)``: one row per 4-character code prefix, named by the
    follow-up text of its lowest stay number (NULL stay numbers lowest).  Among rows sharing
    that number a NULL text wins, else the smallest text.  A ``min_by`` aggregate, so each
    task pre-combines before the shuffle."""
    kept = staging.where(F.col("code_diagnostic").isNotNull() & (F.col("code_diagnostic") != ""))
    num, text = F.col("num_hospitalisation"), F.col("suite_diagnostic_consultation")
    order = F.struct(num.isNotNull(), num, text.isNotNull(), text)
    return (kept.groupBy(code_prefix("code_diagnostic", 4).alias("id"))
            .agg(F.min_by(text, order).alias("name")))


def facility_regions(facilities: DataFrame) -> DataFrame:
    """One region per facility id: the smallest region named by its rows."""
    return facilities.groupBy("id").agg(F.min("region").alias("region"))


def with_facility_region(stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """Give each stay its facility's region ('Unknown' when the id has no facility row).

    The per-id region table has one row per facility; adaptive execution broadcasts it
    when small and otherwise splits a facility holding a large share of the stays."""
    regions = facility_regions(facilities).withColumnRenamed("id", "_fid")
    out = stays.join(regions, F.col("facility_id") == F.col("_fid"), "left").drop("_fid")
    return out.withColumn("region", F.coalesce(F.col("region"), F.lit(UNKNOWN_REGION)))


# --------------------------------------------------------------------------- table loads

def create_stay_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Create the stay fact table partitioned by year at ``path`` if the catalog has none, with the years
    that an earlier session left there."""
    if spark.catalog.tableExists(name):
        return
    spark.sql(f"CREATE TABLE {name} (in_date DATE, out_date DATE, patient_id BIGINT, facility_id STRING, "
              f"diagnosis_id STRING, source_file STRING, year INT) USING {fmt} PARTITIONED BY (year) LOCATION '{path}'")
    if path_exists(spark, path):
        recover_partitions(spark, name)


def write_stays(stays: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Load stays into the year-partitioned table: only the years present in ``stays`` (NULL
    year included) are replaced; other years are kept, and a rerun gives the same table."""
    spark = stays.sparkSession
    create_stay_table(spark, name, path, fmt)
    overwrite_partitions(stays, name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*STAY_COLUMNS)


def replace_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace a whole (unpartitioned) dimension table at ``path`` and return it."""
    spark = df.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_stays_bucketed(stays: DataFrame, name: str, path: str, buckets: int = 64) -> DataFrame:
    """Save the stay fact bucketed by facility and sorted by patient within buckets.

    No shuffle is forced before the write: every task writes its own slice of each bucket,
    so a facility holding a large share of the stays is still written in parallel."""
    write_bucketed(stays.select(*STAY_COLUMNS), name, path, key="facility_id", sort="patient_id", buckets=buckets)
    return stays.sparkSession.table(name)


# --------------------------------------------------------------------------- audits and reports

def load_counts_per_year(stays: DataFrame) -> DataFrame:
    """Rows per partition year (the load report)."""
    return stays.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def facilities_per_region(facilities: DataFrame) -> DataFrame:
    """Rows per region (the facility load report)."""
    return facilities.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))


def diagnosis_letters(diagnoses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common first letters of diagnosis ids (the diagnosis load report)."""
    counts = diagnoses.groupBy(F.substring("id", 1, 1).alias("letter")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("letter").asc_nulls_last()], k)


def warehouse_audit(facilities: DataFrame, stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One-row audit: table sizes, stays with bad dates and stays whose facility or diagnosis
    is missing from its dimension (NULL keys are orphans; a stay counts once)."""
    fac_ids = facilities.select(F.col("id").alias("_k")).distinct()
    diag_ids = diagnoses.select(F.col("id").alias("_d")).distinct()
    flagged = (stays.join(fac_ids.withColumn("_fac_hit", F.lit(True)), F.col("facility_id") == F.col("_k"), "left")
               .join(diag_ids.withColumn("_diag_hit", F.lit(True)), F.col("diagnosis_id") == F.col("_d"), "left"))
    s = flagged.agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(invalid_date_ranges("in_date", "out_date").isNotNull()).alias("invalid_dates"),
        F.count_if(F.col("_fac_hit").isNull()).alias("orphan_facility_rows"),
        F.count_if(F.col("_diag_hit").isNull()).alias("orphan_diagnosis_rows"))
    f = facilities.agg(F.count(F.lit(1)).alias("facilities"))
    d = diagnoses.agg(F.count(F.lit(1)).alias("diagnoses"))
    return constant_join(constant_join(f, s), d).select(
        "facilities", "stays", "diagnoses", "invalid_dates", "orphan_facility_rows", "orphan_diagnosis_rows")


def stay_orphans(stays: DataFrame, facilities: DataFrame, diagnoses: DataFrame, sample: int = 10) -> DataFrame:
    """Per foreign key of the stay fact: orphan stays and the smallest distinct missing keys."""
    return orphan_report(stays, {"facility": ("facility_id", facilities, "id"),
                                 "diagnosis": ("diagnosis_id", diagnoses, "id")}, sample)


def invalid_stay_dates(stays: DataFrame) -> DataFrame:
    """Stays lacking a date or ending before they start, with the reason."""
    reason = invalid_date_ranges("in_date", "out_date")
    return stays.select(reason.alias("reason"), "in_date", "out_date", "patient_id", "facility_id",
                        "diagnosis_id").where(F.col("reason").isNotNull())


def stays_by_region_year(stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """Stays, distinct patients and mean length of stay per facility region and year."""
    s = with_facility_region(stays, facilities)
    days = F.datediff("out_date", "in_date")
    return s.groupBy("region", "year").agg(F.count(F.lit(1)).alias("stays"),
                                           F.count_distinct("patient_id").alias("patients"),
                                           F.avg(days).alias("mean_days"))


def facility_stay_ranking(stays: DataFrame, facilities: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest facilities per region (dense rank on stays, position by row).

    Stays are counted per facility first; the ranking window then sorts one row per
    facility, never raw stays."""
    per_fac = stays.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("stays"))
    ranked = with_facility_region(per_fac, facilities)
    w = Window.partitionBy("region").orderBy(F.col("stays").desc(), F.col("facility_id").asc())
    by_stays = Window.partitionBy("region").orderBy(F.col("stays").desc())
    return (ranked.select("region", F.row_number().over(w).cast("int").alias("position"), "facility_id", "stays",
                          F.dense_rank().over(by_stays).cast("int").alias("rank"))
            .where(F.col("position") <= k))


def stay_readmissions(stays: DataFrame, days: int = 30) -> DataFrame:
    """Readmissions per facility and admission year: stays with both dates known, and those
    followed by another stay of the same patient starting 0 to ``days`` days after discharge.

    The next stay of a patient is the one with the next later admission date, so repeated
    lines of the same stay never readmit each other.  It is found over the patient's distinct
    admission days (a window over at most one row per day, however many stays a patient
    has), then joined back to the stays on (patient, day)."""
    known = stays.where(F.col("patient_id").isNotNull() & F.col("in_date").isNotNull()
                        & F.col("out_date").isNotNull())
    starts = known.select(F.col("patient_id").alias("_p"), F.col("in_date").alias("_d")).distinct()
    w = Window.partitionBy("_p").orderBy("_d")
    following = starts.withColumn("_next", F.lead("_d").over(w))
    joined = known.join(following, (F.col("patient_id") == F.col("_p")) & (F.col("in_date") == F.col("_d")), "left")
    gap = F.datediff(F.col("_next"), F.col("out_date"))
    readmitted = F.col("_next").isNotNull() & (gap >= 0) & (gap <= days)
    return joined.groupBy("facility_id", "year").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(readmitted).alias("readmitted")).withColumn(
        "readmission_rate", F.try_divide(F.col("readmitted").cast("double"), F.col("stays")))


def stay_length_by_family(stays: DataFrame) -> DataFrame:
    """Stays and mean/min/max length of stay per diagnosis family and year."""
    family = F.when(F.col("diagnosis_id") != "", F.substring("diagnosis_id", 1, 1))
    length = F.datediff("out_date", "in_date")
    return stays.groupBy(family.alias("family"), "year").agg(
        F.count(F.lit(1)).alias("stays"), F.avg(length).alias("mean_days"),
        F.min(length).cast("int").alias("min_days"), F.max(length).cast("int").alias("max_days"))


def top_diagnosis_families(stays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent diagnosis families ('' and NULL ids form the NULL family)."""
    family = F.when(F.col("diagnosis_id") != "", F.substring("diagnosis_id", 1, 1))
    counts = stays.groupBy(family.alias("family")).agg(F.count(F.lit(1)).alias("stays"))
    top = top_k(counts, [F.col("stays").desc(), F.col("family").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "family", "stays")


def load_audit(staging: DataFrame) -> DataFrame:
    """Per extract file: lines read, lines the stay load keeps and rejects, and kept lines
    whose admission date does not parse."""
    kept = (F.col("id_patient").isNotNull() & F.col("identifiant_organisation").isNotNull()
            & F.col("date_entree").isNotNull() & (F.col("date_entree") != ""))
    bad = kept & parse_date("date_entree", "dd/MM/yyyy").isNull()
    return staging.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(kept).alias("loaded"),
        (F.count(F.lit(1)) - F.count_if(kept)).alias("rejected"), F.count_if(bad).alias("bad_dates"))


def latest_facility_record(staging: DataFrame) -> DataFrame:
    """The most recent register row of each facility id: from the greatest source file,
    ties broken by the greatest (name, postal code, site code), NULL lowest."""
    kept = staging.where(F.col("identifiant_organisation").isNotNull() & (F.col("identifiant_organisation") != ""))
    return latest_per_key(kept, ["identifiant_organisation"],
                          ["source_file", "raison_sociale_site", "code_postal", "finess_site"])


def facility_duplicates(staging: DataFrame) -> DataFrame:
    """Duplication in the register: surplus whole rows, surplus ids (NULL and '' are groups),
    distinct id groups and ids carrying at least two distinct names."""
    total = staging.agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = staging.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    ids = staging.groupBy("identifiant_organisation").agg(F.count(F.lit(1)).alias("_n"))
    id_stats = ids.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_ids"),
                       F.count(F.lit(1)).alias("distinct_ids"))
    names = (staging.where(F.col("identifiant_organisation").isNotNull() & (F.col("identifiant_organisation") != "")
                           & F.col("raison_sociale_site").isNotNull())
             .groupBy("identifiant_organisation").agg(F.count_distinct("raison_sociale_site").alias("_names"))
             .agg(F.count_if(F.col("_names") >= 2).alias("ids_with_several_names")))
    out = constant_join(constant_join(constant_join(total, distinct_rows), id_stats), names)
    return out.select("rows", (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"), "duplicate_ids",
                      "distinct_ids", "ids_with_several_names")


def enrich_with_facility(stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """Stay records with their facility's name (smallest non-NULL) and region (smallest;
    'Unknown' for unknown, NULL or '' ids).  Works on a stream joined to a static table."""
    dim = facilities.groupBy("id").agg(F.min("name").alias("facility_name"), F.min("region").alias("_region"))
    out = stays.join(dim, stays["identifiant_organisation"] == dim["id"], "left")
    return out.select("num_hospitalisation", "identifiant_organisation", "facility_name",
                      F.coalesce(F.col("_region"), F.lit(UNKNOWN_REGION)).alias("region"))


# --------------------------------------------------------------------------- incremental upsert

def stays_change_year(staging: DataFrame) -> DataFrame:
    """Add the partition year of a staging line: the year of its strict dd/MM/yyyy date."""
    return staging.withColumn("year", year_of(parse_date("date_entree", "dd/MM/yyyy")))


def current_stays(changes: DataFrame) -> DataFrame:
    """One current row per stay number: its last line by (source_file, line_no).

    Exact repeats change nothing, and the result does not depend on how files are grouped
    into loads.  Lines without a stay number are ignored."""
    keyed = changes.where(F.col("num_hospitalisation").isNotNull())
    return latest_per_key(keyed, ["num_hospitalisation"], ["source_file", "line_no"])


def upsert_stay_batch(spark: SparkSession, table: str, batch: DataFrame, stage_path: str) -> None:
    """Merge one batch of staging lines into the year-partitioned current-stay ``table``.

    Only year partitions the batch touches are rewritten: the years of its new rows and the
    years where the rows they replace live.  Those years (one value per partition, so a
    bounded list) are fixed before anything is written and become a partition filter on
    the table scan.  The merged rows are staged first, because a table cannot be
    overwritten from a plan that still reads it; a touched partition left without rows is
    dropped from the catalog table."""
    cols = spark.table(table).columns
    new = stays_change_year(current_stays(batch)).select(*cols).persist()
    try:
        target = spark.table(table)
        replaced = target.join(new.select("num_hospitalisation"), "num_hospitalisation", "left_semi")
        touched = [r["year"] for r in new.select("year").union(replaced.select("year")).distinct().collect()]
        if not touched:
            return
        known = [y for y in touched if y is not None]
        in_touched = F.col("year").isin(known) if known else F.lit(False)
        if None in touched:
            in_touched = in_touched | F.col("year").isNull()
        affected = target.where(in_touched)
        merged = stays_change_year(current_stays(affected.unionByName(new).drop("year"))).select(*cols)
        merged.write.mode("overwrite").parquet(stage_path)
    finally:
        new.unpersist()
    staged = spark.read.parquet(stage_path)
    overwrite_partitions(staged, table)
    kept = {r["year"] for r in staged.select("year").distinct().collect()}
    for year in set(touched) - kept:
        value = "'__HIVE_DEFAULT_PARTITION__'" if year is None else int(year)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (year = {value})")
    spark.catalog.refreshTable(table)


def create_current_stay_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the current-stay table (staging columns plus the year partition)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (num_hospitalisation BIGINT, id_patient BIGINT, "
              f"identifiant_organisation STRING, code_diagnostic STRING, suite_diagnostic_consultation STRING, "
              f"date_entree STRING, jour_hospitalisation INT, source_file STRING, line_no INT, year INT) "
              f"USING parquet PARTITIONED BY (year) LOCATION '{path}'")


# --------------------------------------------------------------------------- jobs over a table folder

def _staging(spark, d):
    return read_table(spark, d, "stay_staging")


def _facilities(spark, d):
    return load_facilities(read_table(spark, d, "facility_staging"), read_table(spark, d, "departments"))


def source_warehouse(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Database and folder of the tables loaded from ``source_dir``; every run and session finds the same ones."""
    database = "stays_" + blake2b(source_dir.rstrip("/").encode(), digest_size=6).hexdigest()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return database, f"{checkpoint_root(spark).rstrip('/')}/wharf-tables/{database}"


def _report(title: str, rows: DataFrame, table: DataFrame | None = None) -> None:
    """Print a small report (a few rows by construction), the table's row count first."""
    size = [f"{table.count()} rows"] if table is not None else []
    print(f"{title}:", *size, *(tuple(r) for r in rows.collect()), sep="\n  ")


def load_facilities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the facility table, report its row count and rows per region, and return it."""
    database, path = source_warehouse(spark, source_dir)
    table = replace_table(_facilities(spark, source_dir), f"{database}.facilities", f"{path}/facilities", "orc")
    _report("facilities per region", facilities_per_region(table), table)
    return table


def load_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stay fact by year partitions, report its rows per year, and return the table."""
    database, path = source_warehouse(spark, source_dir)
    table = write_stays(load_stays(_staging(spark, source_dir)), f"{database}.hospitalisations", f"{path}/hospitalisations", "orc")
    _report("stays per year", load_counts_per_year(table), table)
    return table


def load_diagnoses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the diagnosis table, report its row count and most common first letters, and return it."""
    database, path = source_warehouse(spark, source_dir)
    table = replace_table(load_diagnoses(_staging(spark, source_dir)), f"{database}.diagnoses", f"{path}/diagnoses", "orc")
    _report("most common first letters of diagnosis ids", diagnosis_letters(table), table)
    return table


def warehouse_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row audit; the ten smallest orphan facility ids are logged beside it."""
    staging = _staging(spark, source_dir)
    facilities, hosp = _facilities(spark, source_dir), load_stays(staging)
    orphans = stay_orphans(hosp, facilities, load_diagnoses(staging)).where(F.col("relation") == "facility")
    _report("orphan facility ids (up to ten)", orphans.select("sample"))
    return warehouse_audit(facilities, hosp, load_diagnoses(staging))


def stay_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = _staging(spark, source_dir)
    return stay_orphans(load_stays(staging), _facilities(spark, source_dir), load_diagnoses(staging))


def invalid_stay_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_stay_dates(load_stays(_staging(spark, source_dir)))


def stays_by_region_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays_by_region_year(load_stays(_staging(spark, source_dir)), _facilities(spark, source_dir))


def facility_stay_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facility_stay_ranking(load_stays(_staging(spark, source_dir)), _facilities(spark, source_dir))


def stay_readmissions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_readmissions(load_stays(_staging(spark, source_dir)))


def stay_length_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_length_by_family(load_stays(_staging(spark, source_dir)))


def top_diagnosis_families_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_diagnosis_families(load_stays(_staging(spark, source_dir)))


def load_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_audit(_staging(spark, source_dir))


def latest_facility_record_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_facility_record(read_table(spark, source_dir, "facility_staging"))


def facility_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facility_duplicates(read_table(spark, source_dir, "facility_staging"))


def bucket_stays_by_facility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the stay fact bucketed by facility and return the table."""
    database, path = source_warehouse(spark, source_dir)
    return write_stays_bucketed(load_stays(_staging(spark, source_dir)), f"{database}.hospitalisations_bucketed",
                                f"{path}/hospitalisations_bucketed")


def upsert_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the whole staging extract as one load to an empty current-stay table."""
    path = work_path(spark, "current_stays")
    name = f"current_stays_{path.rsplit('-', 1)[-1]}"
    create_current_stay_table(spark, name, path)
    upsert_stay_batch(spark, name, _staging(spark, source_dir), work_path(spark, "current_stays_stage"))
    return spark.table(name).drop("year")


STAGING_FIELDS = ["id_patient", "identifiant_organisation", "code_diagnostic", "suite_diagnostic_consultation",
                  "date_entree", "jour_hospitalisation", "source_file", "line_no"]


def stay_records(staging: DataFrame) -> DataFrame:
    """Keyed records of the stay extract: the stay number as text key and the other fields as
    a compact JSON object in table order (NULL fields left out)."""
    return staging.select(F.col("num_hospitalisation").cast("string").alias("key"),
                          fields_to_json(*STAGING_FIELDS).alias("value"))


def load_warehouse(spark: SparkSession, staging: DataFrame, register: DataFrame, departments: DataFrame,
                   base_path: str, database: str = "default", fmt: str = "orc") -> dict[str, DataFrame]:
    """Load facilities, hospitalisations and diagnoses into tables of these names and return the saved tables.

    A further run replaces both dimensions, but of the stays only the years it brings."""
    return {
        "facilities": replace_table(load_facilities(register, departments), f"{database}.facilities", f"{base_path}/facilities", fmt),
        "hospitalisations": write_stays(load_stays(staging), f"{database}.hospitalisations", f"{base_path}/hospitalisations", fmt),
        "diagnoses": replace_table(load_diagnoses(staging), f"{database}.diagnoses", f"{base_path}/diagnoses", fmt),
    }


def warehouse_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """What a load left in each table: rows per group and in all, as (table_name, group_value, n, total).

    Facilities are grouped by region, stays by year, and diagnoses by first character, the ten most common."""
    groups = {"facilities": F.col("region"), "hospitalisations": F.col("year").cast("string"), "diagnoses": F.substring("id", 1, 1)}
    counts = None
    for name, group in groups.items():
        rows = tables[name].groupBy(group.alias("group_value")).agg(F.count(F.lit(1)).alias("n"))
        rows = constant_join(rows, rows.agg(F.sum("n").alias("total")))
        if name == "diagnoses":
            rows = top_k(rows, [F.col("n").desc(), F.col("group_value").asc_nulls_last()], 10, rank_name=None)
        rows = rows.select(F.lit(name).alias("table_name"), "group_value", "n", "total")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def _load(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    database, path = source_warehouse(spark, source_dir)
    return load_warehouse(spark, _staging(spark, source_dir), read_table(spark, source_dir, "facility_staging"),
                          read_table(spark, source_dir, "departments"), path, database)


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole warehouse and audit the saved tables, which is what readers will see."""
    return warehouse_audit(*_load(spark, source_dir).values())


def warehouse_load_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole warehouse and report what the load left in its tables."""
    return warehouse_load_report(_load(spark, source_dir))
