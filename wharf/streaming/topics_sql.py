"""Reference SQL (DuckDB dialect) for the streaming queries, stated as the final state once
every record has been processed."""

CONSUME_TOPIC = 'select topic, "partition", "offset", key, value, ts from topic_records'

ARCHIVE_TOPIC = 'select topic, "partition", "offset", key, value, ts, ts::date as day from topic_records'

STREAM_WORD_COUNT = """
select word, count(*) as count from (
  select unnest(string_split(value, ' ')) as word from topic_records where topic = 'lines' and value is not null)
where word <> '' group by word
"""

SOCKET_WORD_COUNT = STREAM_WORD_COUNT

STREAM_FAN_OUT = "select key, count(*) as records from topic_records group by key"
