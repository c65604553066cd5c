"""Reference SQL (DuckDB dialect) stating what each hospital-stay query returns."""

# Facilities, stays and diagnoses as the loads define them.
WAREHOUSE = """
with fac as (
  select distinct identifiant_organisation as id, raison_sociale_site as name, code_postal
  from facility_staging
  where identifiant_organisation is not null and identifiant_organisation <> '' and raison_sociale_site is not null),
facilities as (
  select f.id, f.name, coalesce(d.region, 'Unknown') as region
  from fac f left join departments d on d.code = (case
      when f.code_postal is null or length(f.code_postal) < 2 then null
      when starts_with(f.code_postal, '200') or starts_with(f.code_postal, '201') then '2A'
      when starts_with(f.code_postal, '20') then '2B'
      when starts_with(f.code_postal, '97') or starts_with(f.code_postal, '98') then substr(f.code_postal, 1, 3)
      else substr(f.code_postal, 1, 2) end)),
kept as (
  select *, case when regexp_full_match(date_entree, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 then try_strptime(date_entree, '%d/%m/%Y')::date end as d
  from stay_staging
  where id_patient is not null and identifiant_organisation is not null and date_entree is not null and date_entree <> ''),
hosp as (
  select d as in_date, (d + jour_hospitalisation * interval 1 day)::date as out_date, id_patient as patient_id,
         identifiant_organisation as facility_id, substr(code_diagnostic, 1, 4) as diagnosis_id,
         year(d)::int as year
  from kept),
diagnoses as (
  select id, arg_min_null(name, ord) as name from (
    select substr(code_diagnostic, 1, 4) as id, suite_diagnostic_consultation as name,
           (num_hospitalisation is not null, num_hospitalisation, suite_diagnostic_consultation is not null,
            suite_diagnostic_consultation) as ord
    from stay_staging where code_diagnostic is not null and code_diagnostic <> '') group by id),
fac_region as (select id, min(region) as region from facilities group by id)
"""

LOAD_FACILITIES = WAREHOUSE + "select id, name, region from facilities"

LOAD_STAYS = WAREHOUSE + "select in_date, out_date, patient_id, facility_id, diagnosis_id, year from hosp"

LOAD_DIAGNOSES = WAREHOUSE + "select id, name from diagnoses"

WAREHOUSE_LOAD_REPORT = WAREHOUSE + """
, letters as (select id[1] as letter, count(*) as n from diagnoses group by letter order by n desc, letter limit 10)
select 'facilities' as table_name, region as group_value, count(*) as n, (select count(*) from facilities) as total
from facilities group by region
union all
select 'hospitalisations', year::varchar, count(*), (select count(*) from hosp) from hosp group by year
union all
select 'diagnoses', letter, n, (select count(*) from diagnoses) from letters
"""

WAREHOUSE_AUDIT = WAREHOUSE + """
select (select count(*) from facilities) as facilities, (select count(*) from hosp) as stays,
       (select count(*) from diagnoses) as diagnoses,
       (select count(*) from hosp where in_date is null or out_date is null or out_date < in_date) as invalid_dates,
       (select count(*) from hosp h where not exists (select 1 from facilities f where f.id = h.facility_id))
         as orphan_facility_rows,
       (select count(*) from hosp h where not exists (select 1 from diagnoses g where g.id = h.diagnosis_id))
         as orphan_diagnosis_rows
"""

STAY_ORPHANS = WAREHOUSE + """
, fo as (select facility_id as k from hosp h where not exists (select 1 from facilities f where f.id = h.facility_id)),
do_ as (select diagnosis_id as k from hosp h where not exists (select 1 from diagnoses g where g.id = h.diagnosis_id))
select 'facility' as relation, (select count(*) from fo) as orphans,
       coalesce((select list(k order by k) from (select distinct k from fo where k is not null order by k limit 10)), []) as sample
union all
select 'diagnosis', (select count(*) from do_),
       coalesce((select list(k order by k) from (select distinct k from do_ where k is not null order by k limit 10)), [])
"""

INVALID_STAY_DATES = WAREHOUSE + """
select case when in_date is null then 'no_in_date' when out_date is null then 'no_out_date'
            else 'ends_before_start' end as reason, in_date, out_date, patient_id, facility_id, diagnosis_id
from hosp where in_date is null or out_date is null or out_date < in_date
"""

STAYS_BY_REGION_YEAR = WAREHOUSE + """
select coalesce(r.region, 'Unknown') as region, h.year, count(*) as stays, count(distinct h.patient_id) as patients,
       avg(h.out_date - h.in_date)::double as mean_days
from hosp h left join fac_region r on r.id = h.facility_id group by 1, 2
"""

FACILITY_STAY_RANKING = WAREHOUSE + """
, c as (select facility_id, count(*) as stays from hosp where facility_id is not null group by 1),
r as (select coalesce(fr.region, 'Unknown') as region, c.facility_id, c.stays from c left join fac_region fr on fr.id = c.facility_id),
k as (select region, row_number() over (partition by region order by stays desc, facility_id)::int as position,
             facility_id, stays, dense_rank() over (partition by region order by stays desc)::int as rank from r)
select * from k where position <= 5
"""

STAY_LENGTH_BY_FAMILY = WAREHOUSE + """
select case when diagnosis_id <> '' then substr(diagnosis_id, 1, 1) end as family, year, count(*) as stays,
       avg(out_date - in_date)::double as mean_days, min(out_date - in_date)::int as min_days,
       max(out_date - in_date)::int as max_days
from hosp group by 1, 2
"""

TOP_DIAGNOSIS_FAMILIES = WAREHOUSE + """
, f as (select case when diagnosis_id <> '' then substr(diagnosis_id, 1, 1) end as family, count(*) as stays
        from hosp group by 1)
select row_number() over (order by stays desc, family asc nulls last)::int as rank, family, stays
from f order by stays desc, family asc nulls last limit 10
"""

LOAD_AUDIT = """
with s as (
  select source_file,
         id_patient is not null and identifiant_organisation is not null and date_entree is not null
           and date_entree <> '' as kept,
         case when regexp_full_match(date_entree, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              then try_strptime(date_entree, '%d/%m/%Y') end as d
  from stay_staging)
select source_file, count(*) as lines, count(*) filter (where kept) as loaded,
       count(*) - count(*) filter (where kept) as rejected,
       count(*) filter (where kept and d is null) as bad_dates
from s group by source_file
"""

LATEST_FACILITY_RECORD = """
select identifiant_organisation, source_file, raison_sociale_site, code_postal, finess_site from (
  select *, row_number() over (partition by identifiant_organisation
      order by source_file desc, raison_sociale_site desc nulls last, code_postal desc nulls last,
               finess_site desc nulls last) as rn
  from facility_staging where identifiant_organisation is not null and identifiant_organisation <> '')
where rn = 1
"""

FACILITY_DUPLICATES = """
select (select count(*) from facility_staging) as rows,
       (select count(*) from facility_staging) - (select count(*) from (select distinct * from facility_staging))
         as duplicate_rows,
       (select sum(n - 1) from (select count(*) as n from facility_staging group by identifiant_organisation))::bigint
         as duplicate_ids,
       (select count(*) from (select distinct identifiant_organisation from facility_staging)) as distinct_ids,
       (select count(*) from (select identifiant_organisation from facility_staging
          where identifiant_organisation is not null and identifiant_organisation <> '' and raison_sociale_site is not null
          group by 1 having count(distinct raison_sociale_site) >= 2)) as ids_with_several_names
"""

UPSERT_STAYS = """
select num_hospitalisation, id_patient, identifiant_organisation, code_diagnostic, suite_diagnostic_consultation,
       date_entree, jour_hospitalisation, source_file, line_no
from (select *, row_number() over (partition by num_hospitalisation order by source_file desc, line_no desc,
        id_patient desc nulls last, identifiant_organisation desc nulls last, code_diagnostic desc nulls last,
        suite_diagnostic_consultation desc nulls last, date_entree desc nulls last,
        jour_hospitalisation desc nulls last) as rn
      from stay_staging where num_hospitalisation is not null)
where rn = 1
"""

ENRICH_STAYS_WITH_FACILITY = WAREHOUSE + """
, dim as (select id, min(name) as facility_name, min(region) as region from facilities group by id)
select s.num_hospitalisation, s.identifiant_organisation, d.facility_name, coalesce(d.region, 'Unknown') as region
from stay_staging s left join dim d on d.id = s.identifiant_organisation
"""

READ_STAGING_FILES = """
select coalesce(identifiant_organisation, '') as identifiant_organisation,
       coalesce(raison_sociale_site, '') as raison_sociale_site, coalesce(code_postal, '') as code_postal, source_file
from facility_staging
"""

EXTRACT_STAYS = "select * from stay_staging"

STAY_READMISSIONS = WAREHOUSE + """
, k as (select * from hosp where patient_id is not null and in_date is not null and out_date is not null),
d as (select patient_id, in_date, lead(in_date) over (partition by patient_id order by in_date) as next_in
      from (select distinct patient_id, in_date from k))
select k.facility_id, k.year, count(*) as stays,
       count(*) filter (where d.next_in is not null and d.next_in - k.out_date between 0 and 30) as readmitted,
       (count(*) filter (where d.next_in is not null and d.next_in - k.out_date between 0 and 30))::double / count(*)
         as readmission_rate
from k join d on d.patient_id = k.patient_id and d.in_date = k.in_date
group by 1, 2
"""
