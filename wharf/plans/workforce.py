"""Workforce integration and analysis.

Three delimited feeds (people, jobs, pay) are cleaned and inner-joined into one ten-column
employee table; the analyses answer whether pay varies by sector, how hiring evolves, and
how complete the feeds are.  Every analysis is one or two aggregations over the
integrated rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.functions import completed_years, extract_number, fields_to_json, normalize_dates
from wharf.operators import stats
from wharf.operators.quality import outliers, validate_quarantine
from wharf.operators.relational import constant_join, route_by_content, top_k
from wharf.session import read_table, work_path
from wharf.sinks import write_csv, write_csv_single, write_json_lines, write_parquet, write_partitioned, read_partitioned
from wharf.sources import scan_csv_encoded, scan_csv_infer, scan_csv_schema
from wharf.sources.delimited import DISTINCT_EMPTY

PEOPLE_SCHEMA = "id BIGINT, nom STRING, prenom STRING, date_naissance STRING"
JOBS_SCHEMA = "id_empl BIGINT, annee_embauche INT, fonction STRING"
PAY_SCHEMA = "sexe STRING, secteur STRING, salaire STRING, code_postal STRING, id_empl BIGINT"
INTEGRATED_SCHEMA = (
    "employee_id BIGINT, nom STRING, prenom STRING, date_naissance DATE, annee_embauche INT, "
    "fonction STRING, sexe STRING, secteur STRING, salaire STRING, code_postal STRING"
)
INTEGRATED_COLUMNS = ["employee_id", "nom", "prenom", "date_naissance", "annee_embauche", "fonction",
                      "sexe", "secteur", "salaire", "code_postal"]


# --------------------------------------------------------------------------- feeds

def read_people(spark: SparkSession, path: str) -> DataFrame:
    """People feed: ';' separated, no header, positional columns ``id;nom;prenom;date_naissance``."""
    return scan_csv_schema(spark, path, PEOPLE_SCHEMA, sep=";", header=False)


def read_jobs(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Job feed: ';' separated with a header, Latin-1."""
    return scan_csv_encoded(spark, path, JOBS_SCHEMA, sep=";", header=True, encoding=encoding)


def read_pay(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Pay feed: ';' separated with a header, Latin-1."""
    return scan_csv_encoded(spark, path, PAY_SCHEMA, sep=";", header=True, encoding=encoding)


def integrate_employees(people: DataFrame, jobs: DataFrame, pay: DataFrame) -> DataFrame:
    """Clean birth dates, unify the employee key and inner-join the three feeds.

    Every matching combination is a row (a people rows x j job rows x p pay rows).  The
    joins are equi-joins on the employee id; Spark picks broadcast or sort-merge from the
    measured sizes."""
    p = people.select(F.col("id").alias("employee_id"), "nom", "prenom",
                      normalize_dates("date_naissance").alias("date_naissance"))
    j = jobs.select(F.col("id_empl").alias("employee_id"), "annee_embauche", "fonction")
    s = pay.select(F.col("id_empl").alias("employee_id"), "sexe", "secteur", "salaire", "code_postal")
    return p.join(j, "employee_id", "inner").join(s, "employee_id", "inner").select(*INTEGRATED_COLUMNS)


def integrate_employee_files(spark: SparkSession, people_path: str, jobs_path: str, pay_path: str,
                             out_path: str, single_file: bool = True) -> DataFrame:
    """Read the three feed files, integrate them, export a CSV with a header (replacing the
    previous export) and return the exported rows read back.

    ``single_file`` exports one file for people who open it by hand (the join still runs in
    parallel; only the final write is one task); set it to False for large feeds to write
    one part per task."""
    df = integrate_employees(read_people(spark, people_path), read_jobs(spark, jobs_path), read_pay(spark, pay_path))
    if single_file:
        write_csv_single(df, out_path, header=True, sep=",")
    else:
        write_csv(df, out_path, header=True, sep=",")
    return read_integrated_csv(spark, out_path)


def read_integrated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an integrated-employee CSV export with its declared schema."""
    return spark.read.schema(INTEGRATED_SCHEMA).options(header=True, sep=",", **DISTINCT_EMPTY).csv(path)


def integrated_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated employees from the feed tables stored as Parquet in ``source_dir``."""
    return integrate_employees(read_table(spark, source_dir, "employees"),
                               read_table(spark, source_dir, "employee_jobs"),
                               read_table(spark, source_dir, "employee_pay"))


def with_salary(df: DataFrame, name: str = "salary") -> DataFrame:
    """Add the numeric salary: the first run of digits of ``salaire`` ('31 500' → 31)."""
    return df.withColumn(name, extract_number("salaire"))


# --------------------------------------------------------------------------- analyses

def salary_by_sector(employees: DataFrame, min_count: int = 2) -> DataFrame:
    """Mean, min, max salary and headcount per sector (NULL is a sector), for sectors with at
    least ``min_count`` employees, highest mean first."""
    df = with_salary(employees)
    agg = df.groupBy("secteur").agg(
        F.avg("salary").alias("avg_salary"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.count(F.lit(1)).alias("employee_count"))
    return (agg.where(F.col("employee_count") >= min_count)
            .orderBy(F.col("avg_salary").desc_nulls_last(), F.col("secteur").asc_nulls_last()))


def sector_shares(employees: DataFrame) -> DataFrame:
    """Rows and percent of each non-NULL sector, for pie and bar charts."""
    return stats.value_counts(employees, "secteur")


def employee_condition_shares(employees: DataFrame) -> DataFrame:
    """Count and percent of employees meeting each of a few fixed conditions."""
    df = with_salary(employees)
    conditions = {
        "female": F.col("sexe") == "F",
        "male": F.col("sexe") == "M",
        "no_salary": F.col("salary").isNull(),
        "hired_since_2010": F.col("annee_embauche") >= 2010,
        "salary_over_40000": F.col("salary") > 40000,
    }
    return stats.conditional_share(df, conditions)


def describe_salaries(employees: DataFrame) -> DataFrame:
    """Exact count, mean, sample std, min, interpolated quartiles and max of known salaries."""
    return stats.describe_exact(with_salary(employees), ["salary"]).drop("column_name")


def salary_summary_approx(employees: DataFrame) -> DataFrame:
    """Summary statistics with sketch-based quartiles, one row per statistic."""
    return stats.summary_approx(with_salary(employees), "salary")


def approx_median_salary(employees: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Approximate median of known salaries within ``rel_error`` relative rank error."""
    q = stats.approx_quantile(with_salary(employees), "salary", [0.5], rel_error)
    return q.select("n", F.col("quantiles")[0].cast("int").alias("median"))


def salary_histogram(employees: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width salary histogram, closed on the left, last bin closed on both ends."""
    return stats.histogram(with_salary(employees), "salary", bins)


def sector_extremes(employees: DataFrame) -> DataFrame:
    """The sectors with the highest and the lowest mean salary, and the gap between them."""
    out = stats.group_extremes(with_salary(employees), "secteur", "salary")
    return out.withColumnsRenamed({"top_secteur": "top_sector", "bottom_secteur": "bottom_sector"})


def most_frequent_sector(employees: DataFrame) -> DataFrame:
    """The largest sector (NULL is a group, ranked after every value on ties) and its size."""
    return stats.most_frequent(employees, "secteur", "n", nulls="last")


def salary_rank_in_sector(employees: DataFrame) -> DataFrame:
    """Salary rank per sector, with gaps after ties (rank) and without (dense_rank).

    Ranks are computed over per-(sector, salary) counts, not over raw rows: the window then
    sorts one row per distinct salary of a sector, so a sector holding a large share of the
    employees does not funnel all of its rows through one sorting task.  The ranks are
    joined back on the null-safe (sector, salary) pair."""
    df = with_salary(employees)
    counts = df.groupBy("secteur", "salary").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("secteur").orderBy(F.col("salary").desc_nulls_last())
    ahead = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = counts.select(F.col("secteur").alias("_s"), F.col("salary").alias("_v"),
                          (ahead + 1).cast("int").alias("rank"), F.row_number().over(w).cast("int").alias("dense_rank"))
    cond = F.col("secteur").eqNullSafe(F.col("_s")) & F.col("salary").eqNullSafe(F.col("_v"))
    return df.join(ranks, cond, "inner").select("employee_id", "secteur", "salary", "rank", "dense_rank")


def top_jobs(employees: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` jobs with the most employees (exact text), ties by job name."""
    counts = employees.where(F.col("fonction").isNotNull()).groupBy("fonction").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, [F.col("n").desc(), F.col("fonction").asc()], k)
    return top.select(F.col("rank").cast("int"), "fonction", "n")


def workforce_summary(employees: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """One-row workforce report: size, completeness, pay, gender split, sectors, hiring span and
    the largest sector.  One aggregation plus the largest-sector pick over per-sector counts."""
    df = with_salary(employees)
    accuracy = max(1, int(round(1.0 / rel_error)))
    complete = F.lit(True)
    for c in INTEGRATED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    one = df.agg(
        F.count(F.lit(1)).alias("total_employees"), F.count_if(complete).alias("complete_rows"),
        F.avg("salary").alias("avg_salary"),
        F.percentile_approx("salary", 0.5, accuracy).cast("int").alias("median_salary"),
        F.count_if(F.col("sexe") == "F").alias("female"), F.count_if(F.col("sexe") == "M").alias("male"),
        (F.count_distinct("secteur") + F.max(F.col("secteur").isNull().cast("int"))).cast("bigint").alias("sectors"),
        F.min("annee_embauche").alias("first_hire_year"), F.max("annee_embauche").alias("last_hire_year"),
    )
    per_sector = df.where(F.col("secteur").isNotNull()).groupBy("secteur").agg(F.count(F.lit(1)).alias("n"))
    top = per_sector.agg(F.min_by(F.struct("secteur", "n"), F.struct(-F.col("n"), F.col("secteur"))).alias("t"))
    return constant_join(one, top).select(
        "total_employees", "complete_rows", "avg_salary", "median_salary", "female", "male",
        F.coalesce(F.col("sectors"), F.lit(0)).cast("bigint").alias("sectors"), "first_hire_year", "last_hire_year",
        F.col("t.secteur").alias("top_sector"), F.col("t.n").alias("top_sector_count"))


def hiring_trend(employees: DataFrame) -> DataFrame:
    """Hires per year from the first to the last hire year (gaps filled with 0), the change from
    the previous year, and whether each year is a peak or a valley."""
    hires = employees.where(F.col("annee_embauche").isNotNull()).groupBy(
        F.col("annee_embauche").alias("year")).agg(F.count(F.lit(1)).alias("hires"))
    span = hires.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    filled = years.join(hires, "year", "left").select("year", F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"))
    w = Window.orderBy("year")
    prev, nxt = F.lag("hires").over(w), F.lead("hires").over(w)
    return filled.select(
        F.col("year").cast("int"), "hires", (F.col("hires") - prev).alias("change"),
        ((prev.isNull() | (F.col("hires") > prev)) & (nxt.isNull() | (F.col("hires") > nxt))).alias("is_peak"),
        ((prev.isNull() | (F.col("hires") < prev)) & (nxt.isNull() | (F.col("hires") < nxt))).alias("is_valley"))


def hiring_trend_by_sector(employees: DataFrame) -> DataFrame:
    """Hires per sector (NULL is a sector) and year, from the sector's first to its last hire
    year with gaps filled with 0, the change from the previous year, and peak and valley
    flags against the neighbouring years.

    Hires are counted per (sector, year) first; the filled years and the windows then run
    over one row per sector and year, never over employee rows."""
    hires = (employees.where(F.col("annee_embauche").isNotNull())
             .groupBy("secteur", F.col("annee_embauche").alias("year")).agg(F.count(F.lit(1)).alias("hires")))
    spans = hires.groupBy("secteur").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = spans.select(F.col("secteur").alias("_s"), F.explode(F.sequence("lo", "hi")).alias("_y"))
    cond = F.col("_s").eqNullSafe(F.col("secteur")) & (F.col("_y") == F.col("year"))
    filled = years.join(hires, cond, "left").select(
        F.col("_s").alias("secteur"), F.col("_y").alias("year"),
        F.coalesce(F.col("hires"), F.lit(0)).cast("bigint").alias("hires"))
    w = Window.partitionBy("secteur").orderBy("year")
    prev, nxt = F.lag("hires").over(w), F.lead("hires").over(w)
    return filled.select(
        "secteur", F.col("year").cast("int"), "hires", (F.col("hires") - prev).alias("change"),
        ((prev.isNull() | (F.col("hires") > prev)) & (nxt.isNull() | (F.col("hires") > nxt))).alias("is_peak"),
        ((prev.isNull() | (F.col("hires") < prev)) & (nxt.isNull() | (F.col("hires") < nxt))).alias("is_valley"))


def salary_box_fences(employees: DataFrame, k: float = 1.5) -> DataFrame:
    """Employees whose known salary lies outside the box-plot fences q1 - k*IQR and
    q3 + k*IQR, quartiles interpolated exactly over all known salaries."""
    df = with_salary(employees)
    q1, q3 = F.get("quantiles", F.lit(0)), F.get("quantiles", F.lit(1))
    fences = stats.exact_quantiles(df, "salary", [0.25, 0.75]).select(
        (q1 - k * (q3 - q1)).alias("low_fence"), (q3 + k * (q3 - q1)).alias("high_fence"))
    out = constant_join(df.where(F.col("salary").isNotNull()), fences)
    return out.where((F.col("salary") < F.col("low_fence")) | (F.col("salary") > F.col("high_fence"))).select(
        "employee_id", "secteur", "salary", "low_fence", "high_fence")


def hire_salary_corr(employees: DataFrame) -> DataFrame:
    """Pearson correlation between hire year and salary over rows where both are known."""
    df = with_salary(employees)
    x, y = F.col("annee_embauche").cast("double"), F.col("salary").cast("double")
    return df.agg(F.regr_count(y, x).cast("bigint").alias("n"), stats.pearson(x, y).alias("r"))


def pay_gap(employees: DataFrame) -> DataFrame:
    """Mean pay of women ('F') and men ('M') and the gap, overall and within each sector."""
    df = with_salary(employees)
    fem = F.when(F.col("sexe") == "F", F.col("salary"))
    mal = F.when(F.col("sexe") == "M", F.col("salary"))
    aggs = [F.count(fem).alias("n_f"), F.count(mal).alias("n_m"), F.avg(fem).alias("mean_f"), F.avg(mal).alias("mean_m")]
    overall = df.agg(*aggs).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("secteur"),
                                   "n_f", "n_m", "mean_f", "mean_m")
    by_sector = df.groupBy("secteur").agg(*aggs).select(F.lit("sector").alias("scope"), "secteur",
                                                         "n_f", "n_m", "mean_f", "mean_m")
    return overall.unionByName(by_sector).withColumn("gap", F.col("mean_m") - F.col("mean_f"))


def age_distribution(people: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Employees per ten-year age band at ``as_of``; unknown birth dates form one NULL band."""
    birth = normalize_dates("date_naissance")
    age = completed_years(birth, F.to_date(F.lit(as_of)))
    start = (F.floor(age / 10) * 10).cast("int")
    return (people.select(start.alias("band_start")).groupBy("band_start")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("band_start", (F.col("band_start") + 9).alias("band_end"), "n"))


def salary_outliers(employees: DataFrame, k: float = 2.0) -> DataFrame:
    """Employees whose salary lies more than ``k`` sample standard deviations from the mean."""
    df = with_salary(employees)
    return outliers(df, "salary", k).select("employee_id", "secteur", "salary", "z")


def employee_rules() -> dict:
    """Quarantine rules for integrated employees, in reporting order; a rule fails when its
    check is false or NULL."""
    return {
        "name": F.col("nom").isNotNull() & (F.trim(F.col("nom")) != ""),
        "birth_date": F.col("date_naissance").isNotNull(),
        "hire_year": F.col("annee_embauche").isNotNull(),
        "birth_before_hire": F.year("date_naissance") < F.col("annee_embauche"),
    }


def validate_employees(employees: DataFrame) -> DataFrame:
    """Each integrated row with the names of the rules it fails and whether it is valid."""
    return validate_quarantine(employees, employee_rules())


def split_valid(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid rows to one table and failed rows, with their rule names, to a quarantine."""
    checked.persist()
    try:
        write_parquet(checked.where("valid").drop("failed", "valid"), valid_path)
        write_parquet(checked.where("not valid").drop("valid"), quarantine_path)
    finally:
        checked.unpersist()


def people_json(people: DataFrame) -> DataFrame:
    """Each people row as one compact JSON object (NULL fields left out)."""
    return people.select(fields_to_json("id", "nom", "prenom", "date_naissance").alias("json"))


DATE_ROUTES = {
    "dmy_padded": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "dmy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "iso": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def route_by_date_format(people: DataFrame, rules: dict[str, str] = DATE_ROUTES) -> DataFrame:
    """One row per (row, matching route); a row matching none is routed 'unmatched'."""
    return route_by_content(people.select("id", "date_naissance"), "date_naissance", rules)


def employee_eda_export(spark: SparkSession, integrated_csv: str, export_path: str, stats_path: str) -> DataFrame:
    """Analysis job over an integrated CSV export: read it with inferred types, add the
    numeric salary, export it partitioned by sector (replacing the previous export), write
    the sector statistics as a CSV folder, and return the exported rows read back."""
    df = scan_csv_infer(spark, integrated_csv, sep=",")
    df = df.withColumn("salary_numeric", extract_number(F.col("salaire").cast("string")))
    write_partitioned(df, export_path, ["secteur"])
    write_csv(salary_by_sector(df), stats_path)
    back = read_partitioned(spark, export_path, ["secteur"])
    return back.select(F.col("employee_id").cast("bigint"), F.col("secteur").cast("string"),
                       F.col("salaire").cast("string"), F.col("salary_numeric").cast("int"))


# --------------------------------------------------------------------------- jobs over a table folder

def salary_by_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_by_sector(integrated_from_tables(spark, source_dir))


def sector_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sector_shares(integrated_from_tables(spark, source_dir))


def employee_condition_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_condition_shares(integrated_from_tables(spark, source_dir))


def describe_salaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_salaries(integrated_from_tables(spark, source_dir))


def salary_summary_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_summary_approx(integrated_from_tables(spark, source_dir))


def approx_median_salary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_median_salary(integrated_from_tables(spark, source_dir))


def salary_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_histogram(integrated_from_tables(spark, source_dir))


def sector_extremes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sector_extremes(integrated_from_tables(spark, source_dir))


def most_frequent_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_frequent_sector(integrated_from_tables(spark, source_dir))


def salary_rank_in_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_rank_in_sector(integrated_from_tables(spark, source_dir))


def top_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_jobs(integrated_from_tables(spark, source_dir))


def workforce_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return workforce_summary(integrated_from_tables(spark, source_dir))


def hiring_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hiring_trend(integrated_from_tables(spark, source_dir))


def hire_salary_corr_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hire_salary_corr(integrated_from_tables(spark, source_dir))


def hiring_trend_by_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hiring_trend_by_sector(integrated_from_tables(spark, source_dir))


def salary_box_fences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_box_fences(integrated_from_tables(spark, source_dir))


def pay_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pay_gap(integrated_from_tables(spark, source_dir))


def age_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_distribution(read_table(spark, source_dir, "employees"))


def salary_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_outliers(integrated_from_tables(spark, source_dir))


def validate_employees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate integrated employees, write the valid and quarantine tables, return the checks."""
    checked = validate_employees(integrated_from_tables(spark, source_dir))
    base = work_path(spark, "validate_employees")
    split_valid(checked, f"{base}/valid", f"{base}/quarantine")
    valid = spark.read.parquet(f"{base}/valid").select("employee_id", F.array().cast("array<string>").alias("failed"),
                                                         F.lit(True).alias("valid"))
    bad = spark.read.parquet(f"{base}/quarantine").select("employee_id", "failed", F.lit(False).alias("valid"))
    return valid.unionByName(bad)


def people_to_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the people feed as JSON Lines (failing if the output exists) and return the lines."""
    people = read_table(spark, source_dir, "employees")
    out = work_path(spark, "people_json")
    write_json_lines(people.select("id", "nom", "prenom", "date_naissance"), out, mode="errorifexists")
    return spark.read.text(out).select(F.col("value").alias("json"))


def route_by_date_format_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_by_date_format(read_table(spark, source_dir, "employees"))

