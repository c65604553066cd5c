"""Reference SQL (DuckDB dialect) stating what each hospital-quality query returns."""

_NUM = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _num(col: str) -> str:
    return (f"case when regexp_full_match(trim({col}, ' \t\n\r\f\v'), '{_NUM}') "
            f"then try_cast(trim({col}, ' \t\n\r\f\v') as double) end")


def _int(col: str) -> str:
    return (f"case when regexp_full_match(trim({col}, ' \t\n\r\f\v'), '[+-]?[0-9]+') "
            f"then try_cast(trim({col}, ' \t\n\r\f\v') as integer) end")


def _mean2(col: str, digits: int = 2) -> str:
    """Mean rounded half away from zero, in exact integer arithmetic (non-negative values)."""
    unit = "10000000000::hugeint"
    scale = 10 ** digits
    return (f"((sum(round({col} * 1e10)::hugeint) * {2 * scale} + count({col}) * {unit}) "
            f"// (2 * count({col}) * {unit}))::double / {scale}")


# Typed survey rows, cleaned rows, and the fact.
MART = f"""
with typed as (
  select finess, rs_finess, finess_geo, region, classement,
         {_int('nb_rep_score_all_rea_ajust')} as nb_responses,
         {_num('score_all_rea_ajust')} as score_all, {_num('score_accueil_rea_ajust')} as score_accueil,
         {_num('score_pecinf_rea_ajust')} as score_nursing, {_num('score_pecmed_rea_ajust')} as score_medical,
         {_num('score_chambre_rea_ajust')} as score_room, {_num('score_repas_rea_ajust')} as score_meals,
         {_num('score_sortie_rea_ajust')} as score_discharge,
         evolution, depot
  from survey_results),
clean as (select * exclude (evolution, depot) from typed where score_all is not null),
clin as (
  select finess, region, {_int('ete_ortho_cible_etbt')} as ortho_target, {_int('ete_ortho_obs_etbt')} as ortho_observed,
         {_num('ete_ortho_att_etbt')} as ortho_expected, {_num('ete_ortho_etbt')} as ortho_ratio,
         ete_ortho_pos_seuil_etbt as ortho_quality_level
  from clinical_indicators),
fact as (
  select coalesce(s.finess, c.finess) as establishment_finess, coalesce(s.region, c.region) as location_region,
         1 as date_id, s.classement as classification_code, s.score_all, s.score_accueil, s.score_nursing,
         s.score_medical, s.score_room, s.score_meals, s.score_discharge, s.nb_responses, c.ortho_target,
         c.ortho_observed, c.ortho_expected, c.ortho_ratio, c.ortho_quality_level, s.evolution as trend,
         s.depot as data_submitted
  from typed s full join clin c on s.finess = c.finess),
est as (select distinct finess, rs_finess, finess_geo, rs_finess_geo, region, participation from survey_results)
"""

CLEAN_SURVEY = MART + "select * from clean"

FACT_QUALITY = MART + "select * from fact"

DIM_LOCATION = """
with r as (select region as region_name from survey_results union select region from clinical_indicators)
select region_name, row_number() over (order by region_name asc nulls first) as location_id,
       trim(region_name, ' ') as region_name_clean
from r
"""

DIM_ESTABLISHMENT = MART + """
select row_number() over (order by finess nulls first, rs_finess nulls first, finess_geo nulls first,
         rs_finess_geo nulls first, region nulls first, participation nulls first) as establishment_id, *
from est
"""

REPORT_REGIONS = MART + f"""
select location_region as region_name, count(distinct establishment_finess) as hospital_count,
       {_mean2('score_all')} as avg_satisfaction, {_mean2('score_meals')} as avg_meals_score,
       {_mean2('ortho_ratio')} as avg_ortho_adverse_events
from fact where score_all is not null group by 1
order by avg_satisfaction desc nulls last, region_name asc nulls last limit 10
"""

REPORT_CLASSES = MART + f"""
, dq as (select * from (values (1, 'A', 'Excellent'), (2, 'B', 'Good'), (3, 'C', 'Average'), (4, 'D', 'Poor'),
                               (5, 'DI', 'Data Insufficient'), (6, 'NR', 'Not Reported')) t(id, code, label))
select dq.id as classification_id, dq.label as classification_label, count(*) as hospital_count,
       {_mean2('f.score_all')} as avg_score, {_mean2('f.nb_responses', 0)} as avg_responses
from fact f join dq on f.classification_code = dq.code group by 1, 2 order by 1
"""

REPORT_ATTENTION = MART + """
, j as (select e.rs_finess as hospital_name, e.region, f.score_all as satisfaction_score,
               f.ortho_observed as adverse_events_count, f.ortho_ratio as adverse_events_ratio,
               f.classification_code as quality_class, f.ortho_quality_level
        from fact f join est e on f.establishment_finess = e.finess
        where f.score_all < 70 and f.ortho_observed > 3)
select row_number() over (order by satisfaction_score, adverse_events_count desc, hospital_name nulls first,
         region nulls first, adverse_events_ratio nulls first, quality_class nulls first,
         ortho_quality_level nulls first)::int as rank, *
from j order by rank limit 20
"""

REPORT_BEST = MART + """
, j as (select e.rs_finess as hospital_name, e.region, f.score_all, f.score_accueil as reception, f.score_nursing,
               f.score_medical, f.score_room, f.score_meals, f.score_discharge
        from fact f join est e on f.establishment_finess = e.finess where f.classification_code = 'A')
select row_number() over (order by score_all desc nulls last, hospital_name nulls first, region nulls first,
         reception nulls first, score_nursing nulls first, score_medical nulls first, score_room nulls first,
         score_meals nulls first, score_discharge nulls first)::int as rank, *
from j order by rank limit 10
"""

RECONCILE_MART_COUNTS = MART + """
select 'survey_results' as name, (select count(*) from survey_results) as rows
union all select 'clinical_indicators', (select count(*) from clinical_indicators)
union all select 'dim_location', (select count(*) from (select region from survey_results union select region from clinical_indicators))
union all select 'dim_establishment', (select count(*) from est)
union all select 'dim_classification', 6
union all select 'dim_date', 6
union all select 'fact_quality', (select count(*) from fact)
"""

SURVEY_CLINICAL_LINK = MART + """
, p as (select s.finess, s.score_all as x, c.ortho_observed_d as y
        from typed s join (select finess, {obs} as ortho_observed_d from clinical_indicators) c on s.finess = c.finess),
k as (select x, y from p where x is not null and y is not null),
m as (select count(*) as n, avg(x) as mx, avg(y) as my from k),
q as (select sum((x - mx) * (y - my)) as sxy, sum((x - mx) * (x - mx)) as sxx, sum((y - my) * (y - my)) as syy, max(n) as n
      from k, m)
select (select count(*) from p) as matched_rows, (select count(distinct finess) from p) as common_facilities,
       case when n >= 2 and sxx > 0 and syy > 0 then sxy / sqrt(sxx * syy) end as correlation
from q
""".replace("{obs}", _num("ete_ortho_obs_etbt"))

SURVEY_COLUMNS = [
    "finess", "rs_finess", "finess_geo", "rs_finess_geo", "region", "participation", "depot", "classement",
    "evolution", "nb_rep_score_all_rea_ajust", "score_all_rea_ajust", "score_accueil_rea_ajust",
    "score_pecinf_rea_ajust", "score_pecmed_rea_ajust", "score_chambre_rea_ajust", "score_repas_rea_ajust",
    "score_sortie_rea_ajust",
]

SURVEY_NULL_PROFILE = "\nunion all\n".join(
    f"select {i + 1} as position, '{c}' as column_name, 'string' as data_type, count({c}) as non_null, "
    f"count(*) - count({c}) as missing, 100.0 * (count(*) - count({c})) / count(*) as missing_pct "
    f"from survey_results"
    for i, c in enumerate(SURVEY_COLUMNS))

SURVEY_COMPLETENESS = f"""
select count(*) as total_rows,
       count(*) filter (where {' and '.join(c + ' is not null' for c in SURVEY_COLUMNS)}) as complete_rows,
       count(*) - count(*) filter (where {' and '.join(c + ' is not null' for c in SURVEY_COLUMNS)})
         as incomplete_rows,
       100.0 * count(*) filter (where {' and '.join(c + ' is not null' for c in SURVEY_COLUMNS)}) / count(*)
         as complete_pct
from survey_results
"""

_SCORES = ["score_all", "score_accueil", "score_nursing", "score_medical", "score_room", "score_meals",
           "score_discharge"]

SURVEY_CORRELATIONS = MART + "\nunion all\n".join(
    f"select '{a}' as a, '{b}' as b, "
    f"case when count(*) filter (where {a} is not null and {b} is not null) >= 2 "
    f"and var_pop({a}) filter (where {b} is not null) > 0 and var_pop({b}) filter (where {a} is not null) > 0 "
    f"then corr({a}, {b}) end as r, "
    f"count(*) filter (where {a} is not null and {b} is not null) as n from clean"
    for a in _SCORES for b in _SCORES)

SURVEY_DUPLICATES = """
select (select count(*) from survey_results) - (select count(*) from (select distinct * from survey_results))
         as duplicate_rows,
       (select sum(n - 1) from (select count(*) as n from survey_results group by finess))::bigint as duplicate_finess,
       (select sum(n - 1) from (select count(*) as n from survey_results group by finess_geo))::bigint
         as duplicate_finess_geo
"""

CLASS_VALUE_COUNTS = """
select classement, count(*) as n, 100.0 * count(*) / sum(count(*)) over () as pct
from survey_results where classement is not null group by 1
"""

SCORE_STATS_BY_CLASS = MART + """
select classement, avg(score_all) as mean, median(score_all) as median, count(*) as count
from clean where classement is not null group by 1
"""

REGION_SCORE_MEANS = MART + f"""
select region, {_mean2('score_all')} as score_all, {_mean2('score_accueil')} as score_accueil,
       {_mean2('score_nursing')} as score_nursing, {_mean2('score_medical')} as score_medical,
       {_mean2('score_room')} as score_room, {_mean2('score_meals')} as score_meals,
       {_mean2('score_discharge')} as score_discharge
from clean where region is not null group by 1
"""

SCORE_CUT_HISTOGRAM = MART + """
, b as (select min(score_all) as m, max(score_all) as mx from clean),
e as (select i, case when mx = m then (m - case when m = 0 then 0.001 else abs(m) * 0.001 end)
                       + i * 2 * (case when m = 0 then 0.001 else abs(m) * 0.001 end) / 10
                     when i = 0 then m - 0.001 * (mx - m) else m + i * (mx - m) / 10 end as edge
      from b, range(0, 11) t(i) where m is not null),
bins as (select e1.i::int as bin, e0.edge as lo, e1.edge as hi from e e0 join e e1 on e1.i = e0.i + 1),
c as (select bin, lo, hi, (select count(*) from clean where score_all > lo and score_all <= hi) as count from bins)
select bin, lo, hi, count, floor(count * 50.0 / max(count) over ())::int as bar from c
"""

SURVEY_DESCRIBE = MART + """
select * from (
""" + "\nunion all\n".join(
    f"select '{c}' as column_name, count({c}) as count, avg({c})::double as mean, stddev_samp({c}) as std, "
    f"min({c})::double as min, quantile_cont({c}, 0.25) as p25, quantile_cont({c}, 0.5) as p50, "
    f"quantile_cont({c}, 0.75) as p75, max({c})::double as max from clean"
    for c in ["nb_responses", "score_all", "score_accueil", "score_nursing", "score_medical", "score_room",
              "score_meals", "score_discharge"]) + ")"
