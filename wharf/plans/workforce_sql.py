"""Reference SQL (DuckDB dialect) stating what each workforce query returns.

Tests run these over the same Parquet tables, registered as views under their table
names, and compare the results with the Spark jobs.
"""

# The integrated employee rows and their numeric salary.
INTEGRATED_EMPLOYEES = """
with integrated as (
  select p.id as employee_id, p.nom, p.prenom,
    case when regexp_full_match(p.date_naissance, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           then try_strptime(p.date_naissance, '%d/%m/%Y')::date
         when regexp_full_match(p.date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           then try_strptime(p.date_naissance, '%Y-%m-%d')::date end as date_naissance,
    j.annee_embauche, j.fonction, s.sexe, s.secteur, s.salaire, s.code_postal
  from employees p join employee_jobs j on p.id = j.id_empl join employee_pay s on p.id = s.id_empl
), emp as (
  select *, try_cast(nullif(regexp_extract(salaire, '[0-9]+'), '') as integer) as salary from integrated
)
"""

INTEGRATE_EMPLOYEES = INTEGRATED_EMPLOYEES + """
select employee_id, nom, prenom, date_naissance, annee_embauche, fonction, sexe, secteur, salaire, code_postal
from integrated
"""

EMPLOYEES_WITH_BONUSES = INTEGRATED_EMPLOYEES + """
select i.employee_id, nom, prenom, date_naissance, annee_embauche, fonction, sexe, secteur, salaire, code_postal,
       bonus_id, bonus_amount, bonus_year
from integrated i left join employee_bonuses b on i.employee_id = b.id_empl
"""

SALARY_BY_SECTOR = INTEGRATED_EMPLOYEES + """
select secteur, avg(salary)::double as avg_salary, min(salary) as min_salary, max(salary) as max_salary,
       count(*) as employee_count
from emp group by secteur having count(*) >= 2
order by avg_salary desc nulls last, secteur nulls last
"""

SECTOR_SHARES = INTEGRATED_EMPLOYEES + """
select secteur, count(*) as n, 100.0 * count(*) / sum(count(*)) over () as pct
from emp where secteur is not null group by secteur
"""

EMPLOYEE_CONDITION_SHARES = INTEGRATED_EMPLOYEES + """
, c as (
  select count(*) as total,
         count(*) filter (where sexe = 'F') as female,
         count(*) filter (where sexe = 'M') as male,
         count(*) filter (where salary is null) as no_salary,
         count(*) filter (where annee_embauche >= 2010) as hired_since_2010,
         count(*) filter (where salary > 40000) as salary_over_40000
  from emp)
select 'female' as condition, female as n, case when total > 0 then 100.0 * female / total end as pct from c
union all select 'male', male, case when total > 0 then 100.0 * male / total end from c
union all select 'no_salary', no_salary, case when total > 0 then 100.0 * no_salary / total end from c
union all select 'hired_since_2010', hired_since_2010, case when total > 0 then 100.0 * hired_since_2010 / total end from c
union all select 'salary_over_40000', salary_over_40000, case when total > 0 then 100.0 * salary_over_40000 / total end from c
"""

DESCRIBE_SALARIES = INTEGRATED_EMPLOYEES + """
select count(salary) as count, avg(salary)::double as mean, stddev_samp(salary) as std,
       min(salary)::double as min, quantile_cont(salary, 0.25) as p25, quantile_cont(salary, 0.5) as p50,
       quantile_cont(salary, 0.75) as p75, max(salary)::double as max
from emp
"""

SALARY_HISTOGRAM = INTEGRATED_EMPLOYEES + """
, b as (select min(salary)::double as m, max(salary)::double as mx, (max(salary) - min(salary))::double / 20 as w
        from emp where salary is not null),
bins as (select i::int as bin, case when mx = m then m else m + (i - 1) * w end as lo,
                case when mx = m then m else m + i * w end as hi, m, mx
         from b, range(1, 21) t(i) where m is not null)
select bin, lo, hi, (select count(*) from emp e
  where e.salary is not null and ((mx = m and bin = 1)
     or (mx > m and e.salary >= lo and (e.salary < hi or (bin = 20 and e.salary = mx))))) as count
from bins order by bin
"""

SECTOR_EXTREMES = INTEGRATED_EMPLOYEES + """
, m as (select secteur, avg(salary)::double as mean from emp
        where secteur is not null and salary is not null group by secteur),
t as (select secteur, mean from m order by mean desc, secteur limit 1),
b as (select secteur, mean from m order by mean asc, secteur limit 1)
select t.secteur as top_sector, t.mean as top_mean, b.secteur as bottom_sector, b.mean as bottom_mean,
       t.mean - b.mean as gap
from (select 1) one left join t on true left join b on true
"""

MOST_FREQUENT_SECTOR = INTEGRATED_EMPLOYEES + """
select secteur, count(*) as n from emp group by secteur order by n desc, secteur asc nulls last limit 1
"""

SALARY_RANK_IN_SECTOR = INTEGRATED_EMPLOYEES + """
select employee_id, secteur, salary,
       rank() over (partition by secteur order by salary desc nulls last)::int as rank,
       dense_rank() over (partition by secteur order by salary desc nulls last)::int as dense_rank
from emp
"""

TOP_JOBS = INTEGRATED_EMPLOYEES + """
select row_number() over (order by count(*) desc, fonction)::int as rank, fonction, count(*) as n
from emp where fonction is not null group by fonction order by n desc, fonction limit 5
"""

HIRING_TREND = INTEGRATED_EMPLOYEES + """
, h as (select annee_embauche as year, count(*) as hires from emp where annee_embauche is not null group by 1),
y as (select range::int as year from range((select min(year) from h), (select max(year) from h) + 1)),
f as (select y.year, coalesce(h.hires, 0) as hires from y left join h using (year))
select year, hires, hires - lag(hires) over w as change,
  (lag(hires) over w is null or hires > lag(hires) over w) and (lead(hires) over w is null or hires > lead(hires) over w) as is_peak,
  (lag(hires) over w is null or hires < lag(hires) over w) and (lead(hires) over w is null or hires < lead(hires) over w) as is_valley
from f window w as (order by year) order by year
"""

HIRE_SALARY_CORR = INTEGRATED_EMPLOYEES + """
, p as (select annee_embauche::double as x, salary::double as y from emp
        where annee_embauche is not null and salary is not null),
s as (select count(*) as n, avg(x) as mx, avg(y) as my from p)
select n, case when n >= 2 and sxx > 0 and syy > 0 then sxy / sqrt(sxx * syy) end as r
from (select s.n, sum((x - mx) * (y - my)) as sxy, sum((x - mx) * (x - mx)) as sxx,
             sum((y - my) * (y - my)) as syy from p, s group by s.n) q
"""

PAY_GAP = INTEGRATED_EMPLOYEES + """
select 'all' as scope, null::varchar as secteur,
  count(salary) filter (where sexe = 'F') as n_f, count(salary) filter (where sexe = 'M') as n_m,
  avg(salary) filter (where sexe = 'F')::double as mean_f, avg(salary) filter (where sexe = 'M')::double as mean_m,
  (avg(salary) filter (where sexe = 'M') - avg(salary) filter (where sexe = 'F'))::double as gap
from emp
union all
select 'sector', secteur,
  count(salary) filter (where sexe = 'F'), count(salary) filter (where sexe = 'M'),
  avg(salary) filter (where sexe = 'F')::double, avg(salary) filter (where sexe = 'M')::double,
  (avg(salary) filter (where sexe = 'M') - avg(salary) filter (where sexe = 'F'))::double
from emp group by secteur
"""

AGE_DISTRIBUTION = """
with b as (
  select case when regexp_full_match(date_naissance, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           then try_strptime(date_naissance, '%d/%m/%Y')::date
         when regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           then try_strptime(date_naissance, '%Y-%m-%d')::date end as d
  from employees),
a as (select date_sub('year', d, date '2025-01-01') as age from b)
select (floor(age / 10) * 10)::int as band_start, (floor(age / 10) * 10 + 9)::int as band_end, count(*) as n
from a group by 1, 2
"""

SALARY_OUTLIERS = INTEGRATED_EMPLOYEES + """
, s as (select avg(salary) as mean, stddev_samp(salary) as sd from emp)
select employee_id, secteur, salary, (salary - mean) / sd as z
from emp, s where salary is not null and sd > 0 and abs(salary - mean) > 2 * sd
"""

ROUTE_BY_DATE_FORMAT = """
with r as (
  select id, date_naissance, 'dmy_padded' as route from employees
    where regexp_full_match(date_naissance, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  union all select id, date_naissance, 'dmy' from employees
    where regexp_full_match(date_naissance, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  union all select id, date_naissance, 'iso' from employees
    where regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
select * from r
union all
select id, date_naissance, 'unmatched' from employees
where date_naissance is null or not (regexp_full_match(date_naissance, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   or regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
"""

EMPLOYEE_EDA_EXPORT = INTEGRATED_EMPLOYEES + """
select employee_id, secteur, salaire, salary as salary_numeric from emp
"""

VALIDATE_EMPLOYEES = INTEGRATED_EMPLOYEES + """
select employee_id, list_filter([
    case when not coalesce(nom is not null and trim(nom, ' ') <> '', false) then 'name' end,
    case when date_naissance is null then 'birth_date' end,
    case when annee_embauche is null then 'hire_year' end,
    case when not coalesce(year(date_naissance) < annee_embauche, false) then 'birth_before_hire' end],
    lambda x: x is not null) as failed,
  len(list_filter([
    case when not coalesce(nom is not null and trim(nom, ' ') <> '', false) then 'name' end,
    case when date_naissance is null then 'birth_date' end,
    case when annee_embauche is null then 'hire_year' end,
    case when not coalesce(year(date_naissance) < annee_embauche, false) then 'birth_before_hire' end],
    lambda x: x is not null)) = 0 as valid
from emp
"""

HIRING_TREND_BY_SECTOR = INTEGRATED_EMPLOYEES + """
, h as (select secteur, annee_embauche as year, count(*) as hires from emp where annee_embauche is not null group by 1, 2),
s as (select secteur, min(year) as lo, max(year) as hi from h group by 1),
y as (select s.secteur, r.range::int as year from s, range(s.lo, s.hi + 1) r),
f as (select y.secteur, y.year, coalesce(h.hires, 0) as hires
      from y left join h on y.secteur is not distinct from h.secteur and y.year = h.year)
select secteur, year, hires, hires - lag(hires) over w as change,
  (lag(hires) over w is null or hires > lag(hires) over w) and (lead(hires) over w is null or hires > lead(hires) over w) as is_peak,
  (lag(hires) over w is null or hires < lag(hires) over w) and (lead(hires) over w is null or hires < lead(hires) over w) as is_valley
from f window w as (partition by secteur order by year)
"""

SALARY_BOX_FENCES = INTEGRATED_EMPLOYEES + """
, q as (select quantile_cont(salary, 0.25) as q1, quantile_cont(salary, 0.75) as q3 from emp)
select employee_id, secteur, salary, q1 - 1.5 * (q3 - q1) as low_fence, q3 + 1.5 * (q3 - q1) as high_fence
from emp, q where salary is not null and (salary < q1 - 1.5 * (q3 - q1) or salary > q3 + 1.5 * (q3 - q1))
"""
