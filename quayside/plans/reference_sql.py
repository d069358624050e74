"""DuckDB reference SQL for the reports and jobs, stated independently of the Spark code.

Each statement runs over the input tables registered as views under their names
(topic_messages, stored_records, group_offsets, topic_routes, ...). Times are turned
into UTC wall-clock text explicitly, so the statements do not depend on the DuckDB
session's time zone. Tests compare each query with its statement as a multiset of rows.
"""

# Record time text of a message timestamp: six fraction digits, '.000000' dropped.
_CREATE_DATE = (
    "regexp_replace(strftime(timezone('UTC', \"timestamp\"), '%Y-%m-%d %H:%M:%S.%f'), '[.]000000$', '')"
)

MESSAGE_VALUES_SQL = """
SELECT topic, "partition", "offset", try(decode(value)) AS text,
       CASE WHEN value IS NULL THEN 'null'
            WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
            ELSE 'ok' END AS status
FROM topic_messages
"""

COMMA_SPLIT_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", string_split(try(decode(value)), ',') AS toks
  FROM topic_messages WHERE try(decode(value)) IS NOT NULL
), e AS (SELECT *, unnest(range(len(toks))) AS i FROM d)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS pos, toks[i + 1] AS token FROM e
"""

STAMP_INGEST_TIME_SQL = f"""
SELECT topic, "partition", "offset", {_CREATE_DATE} AS create_date FROM topic_messages
"""

TAG_USER_SQL = """
SELECT topic, "partition", "offset", 'api' AS create_user FROM topic_messages
"""

# Unsplit records of my_topic: null values kept as null, undecodable values left out.
UNSPLIT_MY_TOPIC_SQL = f"""
SELECT {_CREATE_DATE} AS create_date, 'api' AS create_user, try(decode(value)) AS raw_data
FROM topic_messages
WHERE topic = 'my_topic' AND (value IS NULL OR try(decode(value)) IS NOT NULL)
"""

# Split records of my_topic: one per comma token of every decodable, non-null value.
SPLIT_MY_TOPIC_SQL = f"""
SELECT {_CREATE_DATE} AS create_date, 'api' AS create_user,
       unnest(string_split(try(decode(value)), ',')) AS raw_data
FROM topic_messages
WHERE topic = 'my_topic' AND try(decode(value)) IS NOT NULL
"""

DEAD_LETTER_FORMAT_SQL = """
SELECT 'error_topic_data' AS topic, 'topic_name:' || unnest(string_split(try(decode(value)), ',')) AS value
FROM topic_messages
WHERE topic = 'topic_name' AND try(decode(value)) IS NOT NULL
"""

DEAD_LETTER_PARSE_SQL = """
WITH d AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS t
  FROM topic_messages WHERE topic = 'error_topic_data' AND try(decode(value)) IS NOT NULL
)
SELECT "partition", "offset", "timestamp",
       CASE WHEN strpos(t, ':') > 0 THEN substr(t, 1, strpos(t, ':') - 1) END AS source_topic,
       CASE WHEN strpos(t, ':') > 0 THEN substr(t, strpos(t, ':') + 1) ELSE t END AS raw_data
FROM d
"""

MESSAGE_REJECTS_SQL = """
SELECT topic, "partition", "offset", "timestamp", value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason
FROM topic_messages
WHERE topic IN ('my_topic', 'topic_name') AND (value IS NULL OR try(decode(value)) IS NULL)
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_messages GROUP BY ALL HAVING count(*) >= 2
"""

TOPIC_PARTITION_VOLUME_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value(value) AS value,
         min("timestamp") AS f, max("timestamp") AS l
  FROM topic_messages GROUP BY ALL
)
SELECT topic, "partition", count(*) AS messages, sum(n) AS deliveries,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_values,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset, min(f) AS first_time, max(l) AS last_time
FROM m GROUP BY ALL
"""

REPLAY_TIME_WINDOW_SQL = f"""
WITH m AS (SELECT * FROM topic_messages WHERE topic = 'my_topic'),
r AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-04 00:00:00+00') AS first_offset,
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00') AS stop_offset
  FROM m GROUP BY 1
)
SELECT m."partition", m."offset", {_CREATE_DATE} AS create_date, 'api' AS create_user,
       try(decode(value)) AS raw_data
FROM m JOIN r ON m."partition" = r."partition"
WHERE r.first_offset IS NOT NULL AND m."offset" >= r.first_offset
  AND (r.stop_offset IS NULL OR m."offset" < r.stop_offset)
  AND (value IS NULL OR try(decode(value)) IS NOT NULL)
"""

_SAVED = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_offsets) WHERE rn = 1
"""

SAVED_POSITIONS_SQL = _SAVED

POSITION_RESETS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM group_offsets),
w AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM d
)
SELECT group_id, topic, "partition", committed_at, previous_offset, committed_offset,
       previous_offset - committed_offset AS reread
FROM w WHERE committed_offset < previous_offset
"""

CONSUMER_LAG_SQL = f"""
WITH s AS ({_SAVED}),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
SELECT s.group_id, s.topic, s."partition", s.committed_offset,
       (SELECT max(o."offset") + 1 FROM o WHERE o.topic = s.topic AND o."partition" = s."partition") AS end_offset,
       (SELECT count(*) FROM o WHERE o.topic = s.topic AND o."partition" = s."partition"
                                AND o."offset" >= s.committed_offset) AS lag
FROM s
"""

TABLE_SCAN_SQL = "SELECT create_date, create_user, raw_data FROM stored_records"

STORED_DAILY_COUNTS_SQL = """
SELECT CASE WHEN length(create_date) >= 10 THEN substr(create_date, 1, 10) END AS ingest_day, create_user,
       count(*) AS records, count(*) FILTER (WHERE raw_data IS NULL OR raw_data = '') AS empty_rows
FROM stored_records GROUP BY ALL
"""

STORED_RECORDS_DEDUPE_SQL = """
SELECT create_date, create_user, raw_data, count(*) AS copies FROM stored_records GROUP BY ALL
"""

RESPLIT_STORED_RECORDS_SQL = """
SELECT create_date, create_user, unnest(string_split(raw_data, ',')) AS raw_data
FROM stored_records WHERE raw_data IS NOT NULL
"""

MISSING_RECORDS_AUDIT_SQL = f"""
WITH msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE topic = 'my_topic'),
x AS (
  SELECT {_CREATE_DATE} AS create_date, unnest(string_split(try(decode(value)), ',')) AS raw_data
  FROM msg WHERE try(decode(value)) IS NOT NULL
),
e AS (SELECT create_date, raw_data, count(*) AS expected FROM x GROUP BY ALL),
s AS (SELECT create_date, raw_data, count(*) AS stored FROM stored_records WHERE create_user = 'api' GROUP BY ALL)
SELECT e.create_date, e.raw_data, e.expected, coalesce(s.stored, 0) AS stored,
       e.expected - coalesce(s.stored, 0) AS missing
FROM e LEFT JOIN s ON e.create_date = s.create_date AND e.raw_data = s.raw_data
WHERE e.expected > coalesce(s.stored, 0)
"""

BATCH_PREVIEW_SQL = f"""
SELECT create_date, create_user, raw_data FROM (
  SELECT {_CREATE_DATE} AS create_date, 'api' AS create_user, try(decode(value)) AS raw_data,
         "timestamp", "partition", "offset"
  FROM topic_messages
  WHERE topic = 'my_topic' AND (value IS NULL OR try(decode(value)) IS NOT NULL)
  ORDER BY "timestamp", "partition", "offset" LIMIT 20)
"""

# ---- jobs ------------------------------------------------------------------------------

SPLIT_STREAM_JOB_SQL = SPLIT_MY_TOPIC_SQL
DIRECT_STREAM_JOB_SQL = UNSPLIT_MY_TOPIC_SQL
CONFORM_SCHEMA_SQL = UNSPLIT_MY_TOPIC_SQL

MICRO_BATCH_TRIGGER_SQL = """
SELECT topic, "partition", "offset", value FROM topic_messages WHERE topic = 'my_topic'
"""

TOPIC_STREAM_DIRECT_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic = 'my_topic'
"""

TOPIC_STREAM_RESUME_SQL = f"""
WITH s AS (SELECT * FROM ({_SAVED}) WHERE group_id = 'topic' AND topic = 'my_topic')
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM topic_messages m LEFT JOIN s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m.topic = 'my_topic' AND (s.committed_offset IS NULL OR m."offset" >= s.committed_offset)
"""

OFFSET_COMMIT_SQL = f"""
WITH s AS (SELECT * FROM ({_SAVED}) WHERE group_id = 'topic' AND topic = 'my_topic'),
r AS (
  SELECT m."partition", max(m."offset") + 1 AS next_offset
  FROM topic_messages m LEFT JOIN s ON m.topic = s.topic AND m."partition" = s."partition"
  WHERE m.topic = 'my_topic' AND (s.committed_offset IS NULL OR m."offset" >= s.committed_offset)
  GROUP BY 1
)
SELECT 'topic' AS group_id, 'my_topic' AS topic, coalesce(r."partition", s."partition") AS "partition",
       coalesce(r.next_offset, s.committed_offset) AS committed_offset
FROM r FULL OUTER JOIN s ON r."partition" = s."partition"
"""

KEYED_TABLE_UPSERT_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         string_split(try(decode(value)), ',') AS toks
  FROM topic_messages WHERE topic = 'my_topic' AND try(decode(value)) IS NOT NULL
), e AS (SELECT *, unnest(range(len(toks))) AS i FROM d)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS pos, {_CREATE_DATE} AS create_date,
       'api' AS create_user, toks[i + 1] AS raw_data
FROM e
"""

TABLE_APPEND_SQL = f"""
SELECT create_date, create_user, raw_data FROM stored_records
UNION ALL
{UNSPLIT_MY_TOPIC_SQL}
"""

DEAD_LETTER_REPLAY_SQL = f"""
WITH d AS (
  SELECT "timestamp", try(decode(value)) AS t
  FROM topic_messages WHERE topic = 'error_topic_data' AND try(decode(value)) IS NOT NULL
)
SELECT {_CREATE_DATE} AS create_date, 'api' AS create_user, substr(t, strpos(t, ':') + 1) AS raw_data
FROM d WHERE strpos(t, ':') > 0 AND substr(t, 1, strpos(t, ':') - 1) = 'topic_name'
"""

TOPIC_ROUTE_FANOUT_SQL = f"""
WITH j AS (
  SELECT r.keyspace, r.table_name, r.mode, r.delimiter, m."timestamp", m.value, try(decode(m.value)) AS t
  FROM topic_messages m JOIN topic_routes r ON m.topic = r.topic
)
SELECT keyspace, table_name, {_CREATE_DATE} AS create_date, 'api' AS create_user,
       unnest(string_split(t, delimiter)) AS raw_data
FROM j WHERE mode = 'split' AND t IS NOT NULL
UNION ALL
SELECT keyspace, table_name, {_CREATE_DATE} AS create_date, 'api' AS create_user, t AS raw_data
FROM j WHERE mode = 'direct' AND (value IS NULL OR t IS NOT NULL)
"""

TOPIC_PUBLISH_SQL = """
SELECT 'topic_name' AS topic, CAST(NULL AS BLOB) AS key, raw_data AS value FROM stored_records
"""

# ---- operations reports ----------------------------------------------------------------

UNROUTED_TOPICS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS f, max("timestamp") AS l
  FROM topic_messages WHERE topic NOT IN (SELECT topic FROM topic_routes)
  GROUP BY ALL
)
SELECT topic, count(*) AS messages, sum(n) AS deliveries, min(f) AS first_time, max(l) AS last_time
FROM m GROUP BY topic
"""

DEAD_LETTER_BACKLOG_SQL = """
WITH s AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start FROM group_offsets
  WHERE group_id = 'dead-letter-reprocess' AND topic = 'error_topic_data' GROUP BY ALL
), d AS (
  SELECT "timestamp", try(decode(value)) AS t
  FROM topic_messages LEFT JOIN s USING ("partition")
  WHERE topic = 'error_topic_data' AND try(decode(value)) IS NOT NULL AND "offset" >= coalesce(start, 0)
), p AS (
  SELECT "timestamp",
         CASE WHEN strpos(t, ':') > 0 THEN substr(t, 1, strpos(t, ':') - 1) END AS source_topic,
         CASE WHEN strpos(t, ':') > 0 THEN substr(t, strpos(t, ':') + 1) ELSE t END AS raw_data
  FROM d
)
SELECT source_topic, count(*) AS dead_letters, sum(octet_length(encode(raw_data))) AS raw_bytes,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM p GROUP BY source_topic
"""

ROUTE_LAG_SQL = f"""
WITH s AS ({_SAVED}),
r AS (SELECT route_name, topic, consumer_group FROM topic_routes WHERE consumer_group IS NOT NULL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
pp AS (
  SELECT r.route_name, r.topic, r.consumer_group, o."partition",
         bool_or(s.committed_offset IS NOT NULL) AS has_pos,
         count(*) FILTER (WHERE s.committed_offset IS NULL OR o."offset" >= s.committed_offset) AS lag
  FROM r JOIN o ON o.topic = r.topic
  LEFT JOIN s ON s.group_id = r.consumer_group AND s.topic = r.topic AND s."partition" = o."partition"
  GROUP BY ALL
)
SELECT r.route_name, r.topic, r.consumer_group,
       coalesce(count(pp."partition"), 0) AS partitions,
       coalesce(count(*) FILTER (WHERE pp.has_pos), 0) AS committed_partitions,
       coalesce(sum(pp.lag), 0) AS lag
FROM r LEFT JOIN pp ON pp.route_name = r.route_name
GROUP BY r.route_name, r.topic, r.consumer_group
"""

DEAD_LETTER_REPROCESS_STREAM_SQL = f"""
WITH s AS (SELECT * FROM ({_SAVED}) WHERE group_id = 'dead-letter-reprocess' AND topic = 'error_topic_data'),
d AS (
  SELECT m."timestamp", try(decode(m.value)) AS t
  FROM topic_messages m LEFT JOIN s ON m.topic = s.topic AND m."partition" = s."partition"
  WHERE m.topic = 'error_topic_data' AND try(decode(m.value)) IS NOT NULL
    AND (s.committed_offset IS NULL OR m."offset" >= s.committed_offset)
),
p AS (
  SELECT "timestamp", substr(t, 1, strpos(t, ':') - 1) AS source_topic, substr(t, strpos(t, ':') + 1) AS raw_data
  FROM d WHERE strpos(t, ':') > 0
),
g AS (
  SELECT DISTINCT topic, keyspace, table_name FROM topic_routes
  WHERE on_error = 'dead_letter' AND coalesce(error_topic, 'error_topic_data') = 'error_topic_data'
)
SELECT g.keyspace, g.table_name, {_CREATE_DATE} AS create_date, 'api' AS create_user, p.raw_data
FROM p JOIN g ON g.topic = p.source_topic
"""

MESSAGE_QUARANTINE_COUNTS_SQL = """
WITH r AS (SELECT topic, bool_or(mode = 'split') AS splits FROM topic_routes GROUP BY topic),
f AS (
  SELECT m.topic, m."partition", m."offset", m."timestamp",
         CASE WHEN m.value IS NOT NULL AND try(decode(m.value)) IS NULL THEN 'invalid_utf8'
              WHEN m.value IS NULL AND r.splits THEN 'null_value' END AS reason
  FROM topic_messages m JOIN r ON m.topic = r.topic
)
SELECT topic, reason, count(*) AS "rows",
       count(DISTINCT ("partition", "offset")) AS distinct_items,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM f WHERE reason IS NOT NULL GROUP BY topic, reason
"""

HOURLY_TOPIC_VOLUME_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", count(*) AS n, max(coalesce(octet_length(value), 0)) AS b,
         min("timestamp") AS t
  FROM topic_messages GROUP BY ALL
)
SELECT topic, date_trunc('hour', t) AS window_start, count(*) AS messages, sum(n) AS deliveries,
       sum(b) AS value_bytes
FROM m GROUP BY ALL
"""

HOURLY_TOPIC_VOLUME_STREAM_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", min("timestamp") AS t, max(coalesce(octet_length(value), 0)) AS b
  FROM topic_messages GROUP BY ALL
)
SELECT topic, date_trunc('hour', t) AS window_start, count(*) AS messages, sum(b) AS value_bytes
FROM m
GROUP BY topic, date_trunc('hour', t)
"""

TOPIC_ARCHIVE_JOB_SQL = """
SELECT DISTINCT *, timezone('UTC', "timestamp")::DATE AS day FROM topic_messages
"""

GROUP_REWIND_JOB_SQL = """
WITH start AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS first
  FROM group_offsets
  WHERE group_id = 'topic' AND topic = 'my_topic' AND committed_at < TIMESTAMPTZ '2026-03-04 00:00:00+00'
  GROUP BY ALL
), numbered AS (
  SELECT "partition", "offset", coalesce(len(string_split(try(decode(value)), ',')), 0) AS tokens,
         (dense_rank() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 30 AS batch
  FROM topic_messages LEFT JOIN start USING ("partition")
  WHERE topic = 'my_topic' AND "offset" >= coalesce(first, 0)
)
SELECT 'topic' AS group_id, 'my_topic' AS topic, "partition", batch, min("offset") AS first_offset,
       max("offset") + 1 AS committed_offset, count(*) AS deliveries, sum(tokens)::BIGINT AS records
FROM numbered GROUP BY ALL
"""

DEDUPLICATED_STREAM_JOB_SQL = f"""
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
  WHERE topic = 'my_topic' AND try(decode(value)) IS NOT NULL
)
SELECT {_CREATE_DATE} AS create_date, 'api' AS create_user, unnest(string_split(try(decode(value)), ',')) AS raw_data FROM m
"""

OFFSET_GAPS_SQL = """
WITH m AS (SELECT topic, "partition", "offset", min("timestamp") AS t FROM topic_messages GROUP BY ALL),
w AS (
  SELECT *, lag("offset") OVER o AS before, lag(t) OVER o AS before_time
  FROM m WINDOW o AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS missing,
       before_time, t AS after_time
FROM w WHERE "offset" > before + 1
"""

MESSAGE_READ_TIMES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", min("timestamp") AS t FROM topic_messages GROUP BY ALL)
SELECT c.group_id, m.topic, m."partition", m."offset", m.t AS "timestamp",
       (max({'at': c.committed_at, 'position': c.committed_offset}) FILTER (WHERE c.committed_at <= m.t)).position AS position,
       min(c.committed_at) FILTER (WHERE c.committed_offset > m."offset") AS read_at
FROM m JOIN group_offsets c ON m.topic = c.topic AND m."partition" = c."partition"
GROUP BY ALL
"""

SILENT_PERIODS_SQL = """
WITH w AS (
  SELECT topic, lag("timestamp") OVER (PARTITION BY topic ORDER BY "timestamp") AS silent_from, "timestamp" AS silent_to
  FROM topic_messages
)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS seconds
FROM w WHERE epoch_us(silent_to) - epoch_us(silent_from) > 300000000
"""

KEYED_STATE_JOB_SQL = """
SELECT topic, key, value, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS n
  FROM topic_messages WHERE key IS NOT NULL)
WHERE n = 1 AND value IS NOT NULL
"""
