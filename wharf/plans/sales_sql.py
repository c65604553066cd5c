"""Reference SQL (DuckDB dialect) for the store-sales, text and cell-store queries."""

_VALID_COST = "regexp_full_match(cost, '[0-9]+([.][0-9]{1,2})?')"

SALES_BY_STORE = f"""
select store, coalesce(sum(case when {_VALID_COST} then cost::decimal(20,2) end), 0)::decimal(20,2) as total,
       count(*) as lines, count(*) filter (where cost is null or not {_VALID_COST}) as invalid_lines
from purchases group by store
"""

STORE_MONTHLY_SALES = f"""
with m as (
  select store, case when regexp_full_match(purchase_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      and try_strptime(purchase_date, '%Y-%m-%d') is not null then substr(purchase_date, 1, 7) end as month,
         coalesce(sum(case when {_VALID_COST} then cost::decimal(20,2) end), 0)::decimal(20,2) as total, count(*) as lines
  from purchases group by 1, 2)
select store, month, total, lines,
       case when month is not null then total - lag(total) over (partition by store, month is null order by month) end
         as change
from m
"""

TOP_STORES = f"""
with t as ({SALES_BY_STORE})
select row_number() over (order by total desc, store asc nulls last)::int as rank, store, total
from t order by total desc, store asc nulls last limit 10
"""

SALES_WITH_CLICKS = """
select user_id, ts::date as day, count(*) filter (where event_type = 'click') as clicks,
       count(*) filter (where event_type = 'purchase') as purchases,
       sum(value) filter (where event_type = 'purchase') as purchase_value
from events where user_id is not null and ts is not null group by 1, 2
having count(*) filter (where event_type = 'click') >= 1 and count(*) filter (where event_type = 'purchase') >= 1
"""

WORD_COUNT = """
select word, count(*) as count from (
  select unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) as word from topic_records where value is not null)
where word <> '' group by word
"""

TOKEN_COUNT = """
select token, count(*) as count from (
  select unnest(string_split(value, ' ')) as token from topic_records where value is not null)
where token <> '' group by token
"""

TOP_WORDS = """
with w as (
  select word, count(*) as count from (
    select unnest(regexp_split_to_array(lower(value), '[ \t\n\r\f]+')) as word from topic_records where value is not null)
  where word <> '' group by word)
select row_number() over (order by count desc, word desc)::int as rank, word, count
from w order by count desc, word desc limit 3
"""

_CURRENT = """
with cur as (
  select row_key, family, qualifier, arg_max(version, (version, put_id)) as version,
         arg_max(value, (version, put_id)) as value, arg_max(put_id, (version, put_id)) as put_id
  from ledger_cells group by 1, 2, 3)
"""

CELLS_IMPORT = """
select distinct on (row_key, qualifier) row_key, 'cf' as family, qualifier, 1::bigint as version, value from (
  select row_key, 'date' as qualifier, coalesce(purchase_date, '') as value from purchases
  union all select row_key, 'time', coalesce(purchase_time, '') from purchases
  union all select row_key, 'town', coalesce(store, '') from purchases
  union all select row_key, 'product', coalesce(product, '') from purchases
  union all select row_key, 'price', coalesce(cost, '') from purchases
  union all select row_key, 'payment', coalesce(payment, '') from purchases)
"""

CELLS_PUT = _CURRENT + "select row_key, family, qualifier, version, value, put_id from cur"

CELLS_SCAN = _CURRENT + """
select row_key,
  max(value) filter (where family = 'customer' and qualifier = 'name') as customer_name,
  max(value) filter (where family = 'customer' and qualifier = 'city') as customer_city,
  max(value) filter (where family = 'customer' and qualifier = 'email') as customer_email,
  max(value) filter (where family = 'customer' and qualifier = 'tel') as customer_tel,
  max(value) filter (where family = 'sales' and qualifier = 'product') as sales_product,
  max(value) filter (where family = 'sales' and qualifier = 'amount') as sales_amount,
  max(value) filter (where family = 'sales' and qualifier = 'discount') as sales_discount
from cur group by row_key order by row_key
"""

CELLS_GET = _CURRENT + "select row_key, family, qualifier, version, value from cur where row_key like '%00'"

CELLS_VERSIONS = """
select put_id, row_key, family, qualifier, version, value, version_rank from (
  select *, row_number() over (partition by row_key, family, qualifier order by version desc, put_id desc)::int
    as version_rank from ledger_cells)
where version_rank <= 3
"""

CELLS_ROW_COUNT = """
select count(distinct row_key) as rows, (select count(*) from (select distinct row_key, family, qualifier from ledger_cells)) as cells,
       count(*) as writes from ledger_cells
"""

CELLS_SUM = _CURRENT + """
, a as (select case when regexp_full_match(value, '[$]?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([.][0-9]{2})?')
                    then replace(replace(value, '$', ''), ',', '')::decimal(20,2) end as amount
        from cur where family = 'sales' and qualifier = 'amount')
select coalesce(sum(amount), 0)::decimal(20,2) as total, count(amount) as amounts, count(*) - count(amount) as skipped from a
"""
