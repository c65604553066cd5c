"""Reference SQL (DuckDB dialect) for the landing-folder queries."""

FILE_INVENTORY = """
with latest as (select path, max(modified) as modified from landing_files group by path)
select l.path, regexp_extract(l.path, '[^/]*$') as name, sum(octet_length(f.content) + 1) as size
from latest l join landing_files f on f.path = l.path and f.modified = l.modified group by l.path
"""

TAG_RECORDS = """
select path, modified, line_no,
       'people_' || sha256(path || '|' || strftime(modified, '%Y-%m-%d %H:%M:%S.%f') || '|' || line_no::varchar)
         || '.json' as name
from landing_files
"""

INCREMENTAL_FILE_LOAD = """
select path, modified, count(*) as lines, sum(octet_length(content)) as bytes from landing_files group by 1, 2
"""
