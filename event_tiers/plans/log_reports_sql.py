"""DuckDB SQL stating what the log reports return, over views named like the tables.

The tests compare the Spark jobs with these statements.
``PARSED`` types payloads by the same rules as the Spark parser: valid UTF-8
holding one JSON object; a JSON integer user id within 32 bits; strings kept
as they are and other JSON values as their text; an integer time in epoch
seconds or ISO-8601 text with an offset.
"""

# Window arithmetic in epoch microseconds: start of the tumbling window of width W.
def window_start_sql(col: str, width_us: int) -> str:
    return (
        f"timezone('UTC', make_timestamp(epoch_us({col}) - "
        f"((epoch_us({col}) % {width_us}) + {width_us}) % {width_us}))"
    )


ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

PARSED = f"""
src AS (
  SELECT partition, "offset", timestamp AS broker_time, value, try(decode(value)) AS txt
  FROM messages WHERE topic = 'user_events'
),
checked AS (
  SELECT partition, "offset", broker_time, value, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM src
),
obj AS (
  SELECT partition, "offset", broker_time, value,
         CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS txt
  FROM checked
),
typed AS (
  SELECT *, txt IS NOT NULL AS is_object,
    json_type(txt, '$.user_id') AS t_user,
    json_type(txt, '$.event_type') AS t_type,
    json_type(txt, '$.timestamp') AS t_time,
    json_type(txt, '$.event_id') AS t_id
  FROM obj
),
parsed AS (
  SELECT partition, "offset", broker_time, value, is_object, t_user, t_type, t_time, t_id,
    CASE WHEN t_user IN ('UBIGINT', 'BIGINT')
          AND json_extract(txt, '$.user_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(txt, '$.user_id')::INTEGER END AS user_id,
    CASE WHEN t_type = 'VARCHAR' THEN json_extract_string(txt, '$.event_type')
         WHEN t_type IS NOT NULL AND t_type <> 'NULL' THEN json_extract(txt, '$.event_type')::VARCHAR END AS event_type,
    CASE WHEN t_time IN ('UBIGINT', 'BIGINT')
         THEN timezone('UTC', make_timestamp(json_extract(txt, '$.timestamp')::BIGINT * 1000000))
         WHEN t_time = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.timestamp'), '{ISO_WITH_OFFSET}')
         THEN try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) END AS timestamp,
    CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(txt, '$.event_id')
         WHEN t_id IS NOT NULL AND t_id <> 'NULL' THEN json_extract(txt, '$.event_id')::VARCHAR END AS event_id
  FROM typed
),
events AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS event_date FROM parsed
),
valid AS (
  SELECT * FROM events WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL
),
valid_pos AS (
  SELECT DISTINCT ON (partition, "offset") * FROM valid
),
firsts AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition, "offset") = 1
)
"""

PARSE_PAYLOADS_SQL = f"""WITH {PARSED}
SELECT partition, "offset", broker_time, user_id, event_type, timestamp, event_id, event_date FROM events"""

REQUIRED_FIELDS_FILTER_SQL = f"""WITH {PARSED}
SELECT partition, "offset", broker_time, user_id, event_type, timestamp, event_id, event_date FROM valid"""

DEDUP_EVENTS_BATCH_SQL = f"""WITH {PARSED}
SELECT event_id, user_id, event_type, timestamp, event_date, partition, "offset" FROM firsts"""

BATCH_WINDOW_COUNTS_SQL = f"""WITH {PARSED}
SELECT {window_start_sql('timestamp', 600_000_000)} AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS event_count
FROM firsts GROUP BY ALL"""

_STATE = """CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'missing' WHEN {v} IS NULL THEN 'mistyped' ELSE 'ok' END"""

PAYLOAD_VALIDATION_STATUS_SQL = f"""WITH {PARSED},
st AS (
  SELECT DISTINCT partition, "offset", is_object,
    {_STATE.format(t='t_id', v='event_id')} AS s_id,
    {_STATE.format(t='t_type', v='event_type')} AS s_type,
    {_STATE.format(t='t_time', v='timestamp')} AS s_time,
    {_STATE.format(t='t_user', v='user_id')} AS s_user
  FROM parsed
)
SELECT partition, "offset",
  CASE WHEN NOT is_object THEN 'malformed'
       WHEN 'missing' IN (s_id, s_type, s_time) THEN 'missing'
       WHEN 'mistyped' IN (s_id, s_type, s_time) THEN 'mistyped'
       ELSE 'ok' END AS status,
  CASE WHEN is_object THEN s_user END AS user_status
FROM st"""

QUARANTINE_EVENTS_SQL = f"""WITH {PARSED},
st AS (
  SELECT DISTINCT partition, "offset", broker_time, value, is_object,
    {_STATE.format(t='t_id', v='event_id')} AS s_id,
    {_STATE.format(t='t_type', v='event_type')} AS s_type,
    {_STATE.format(t='t_time', v='timestamp')} AS s_time
  FROM parsed
),
r AS (
  SELECT partition, "offset", broker_time AS timestamp, value,
    CASE WHEN NOT is_object THEN ['malformed']
    ELSE list_filter([
      CASE s_id WHEN 'missing' THEN 'missing:event_id' WHEN 'mistyped' THEN 'invalid:event_id' END,
      CASE s_type WHEN 'missing' THEN 'missing:event_type' WHEN 'mistyped' THEN 'invalid:event_type' END,
      CASE s_time WHEN 'missing' THEN 'missing:timestamp' WHEN 'mistyped' THEN 'invalid:timestamp' END
    ], lambda x: x IS NOT NULL) END AS reasons
  FROM st
)
SELECT * FROM r WHERE len(reasons) > 0"""

NEXT_OFFSETS_AFTER_RUN_SQL = """SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS next_offset
FROM messages GROUP BY ALL"""

CONSUMER_LAG_SQL = """WITH saved AS (
  SELECT topic, partition, arg_max(next_offset, batch_id) AS committed_offset
  FROM checkpoint_offsets
  WHERE query_name = 'bronze_ingest' AND topic = 'user_events' AND committed
  GROUP BY ALL
),
pos AS (SELECT DISTINCT topic, partition, "offset" FROM messages WHERE topic = 'user_events')
SELECT p.topic, p.partition, any_value(s.committed_offset) AS committed_offset,
       max(p."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE s.committed_offset IS NULL OR p."offset" >= s.committed_offset) AS lag_messages
FROM pos p LEFT JOIN saved s USING (topic, partition)
GROUP BY p.topic, p.partition"""

PARTITION_OFFSET_SUMMARY_SQL = """WITH per AS (
  SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
         count(DISTINCT "offset") AS messages, count(*) AS n_rows,
         min(timestamp) AS first_time, max(timestamp) AS last_time
  FROM messages GROUP BY ALL
)
SELECT topic, partition, first_offset, last_offset, messages,
       last_offset - first_offset + 1 - messages AS gaps, n_rows - messages AS copies,
       first_time, last_time, messages / sum(messages) OVER (PARTITION BY topic) AS share
FROM per"""

BRONZE_REPLAY_COPIES_SQL = """SELECT topic, partition, "offset", count(*) AS copies
FROM messages GROUP BY ALL HAVING count(*) > 1"""

TOPIC_THROUGHPUT_PER_MINUTE_SQL = """WITH pos AS (
  SELECT DISTINCT topic, partition, "offset", date_trunc('minute', timezone('UTC', timestamp)) AS m,
         coalesce(octet_length(value), 0) AS size
  FROM messages
)
SELECT topic, timezone('UTC', m) AS minute, count(*) AS messages, sum(size)::BIGINT AS value_bytes
FROM pos GROUP BY ALL"""

PAYLOAD_SIZE_PROFILE_SQL = """WITH pos AS (
  SELECT DISTINCT partition, "offset", CAST(timezone('UTC', timestamp) AS DATE) AS day,
         coalesce(octet_length(value), 0) AS size
  FROM messages WHERE topic = 'user_events'
)
SELECT day, count(*) AS messages, avg(size) AS avg_bytes, max(size)::BIGINT AS max_bytes,
       count(*) FILTER (WHERE size > 10240) AS over_10kb
FROM pos GROUP BY ALL"""

INGEST_FUNNEL_DAILY_SQL = f"""WITH {PARSED},
d AS (
  SELECT partition, "offset", CAST(timezone('UTC', broker_time) AS DATE) AS day, event_id,
         event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL AS ok
  FROM parsed
)
SELECT day, count(*) AS stored_rows, count(DISTINCT (partition, "offset")) AS messages,
       count(DISTINCT (partition, "offset")) FILTER (WHERE ok) AS valid,
       count(DISTINCT (partition, "offset")) - count(DISTINCT (partition, "offset")) FILTER (WHERE ok) AS rejected,
       count(DISTINCT event_id) FILTER (WHERE ok) AS distinct_ids
FROM d GROUP BY ALL"""

MALFORMED_RATE_HOURLY_SQL = f"""WITH {PARSED},
d AS (
  SELECT DISTINCT partition, "offset", date_trunc('hour', timezone('UTC', broker_time)) AS h,
         NOT (event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL) AS rejected,
         NOT is_object AS malformed
  FROM parsed
)
SELECT timezone('UTC', h) AS hour, count(*) AS messages, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE rejected) / count(*) AS rejected_share
FROM d GROUP BY ALL"""

PAYLOAD_FIELD_DRIFT_SQL = f"""WITH {PARSED},
d AS (
  SELECT DISTINCT partition, "offset", CAST(timezone('UTC', broker_time) AS DATE) AS day,
         list_sort(list_distinct(json_keys(txt))) AS fields
  FROM obj WHERE txt IS NOT NULL
)
SELECT day, fields, count(*) AS message_count FROM d GROUP BY ALL"""

_DELAY = "(epoch_us(broker_time) - epoch_us(timestamp)) / 1e6"

ARRIVAL_DELAY_STATS_SQL = f"""WITH {PARSED},
d AS (SELECT event_type, {_DELAY} AS delay FROM valid_pos)
SELECT event_type, count(*) AS messages, min(delay) AS min_delay_s, max(delay) AS max_delay_s,
       avg(delay) AS avg_delay_s, count(*) FILTER (WHERE delay > 600) AS late_10m
FROM d GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {PARSED},
d AS (SELECT CAST(timezone('UTC', broker_time) AS DATE) AS day, {_DELAY} AS delay FROM valid_pos)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE delay > 600) AS late,
       count(*) FILTER (WHERE delay > 600) / count(*) AS late_share, max(delay) AS max_delay_s
FROM d GROUP BY ALL"""

LATE_ROWS_DROPPED_SQL = f"""WITH {PARSED},
h AS (
  SELECT date_trunc('hour', timezone('UTC', broker_time)) AS hour, max(timestamp) AS max_time
  FROM valid_pos GROUP BY ALL
),
c AS (
  SELECT hour, max(max_time) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
         - INTERVAL 10 MINUTE AS cutoff
  FROM h
)
SELECT v.partition, v."offset", v.event_id, v.timestamp, v.broker_time, c.cutoff
FROM valid_pos v JOIN c ON date_trunc('hour', timezone('UTC', v.broker_time)) = c.hour
WHERE v.timestamp <= c.cutoff"""

REDELIVERY_REPORT_SQL = f"""WITH {PARSED}
SELECT event_id, count(*) AS deliveries, list_sort(list(DISTINCT partition)) AS partitions,
       min(broker_time) AS first_time, max(broker_time) AS last_time,
       count(DISTINCT value) = 1 AS same_payload
FROM valid_pos GROUP BY event_id HAVING count(*) >= 2"""

CONFLICTING_EVENT_IDS_SQL = f"""WITH {PARSED}
SELECT event_id, count(DISTINCT (coalesce(user_id::VARCHAR, '<null>'), event_type, timestamp)) AS versions,
       count(*) AS messages
FROM valid_pos GROUP BY event_id
HAVING count(DISTINCT (coalesce(user_id::VARCHAR, '<null>'), event_type, timestamp)) > 1"""

UNKNOWN_EVENT_TYPES_SQL = f"""WITH {PARSED}
SELECT v.event_type, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       v.event_type IN (SELECT event_type FROM event_types) AS in_catalog
FROM valid_pos v
WHERE v.event_type NOT IN (SELECT event_type FROM event_types WHERE is_active)
GROUP BY v.event_type"""

MALFORMED_EVENT_IDS_SQL = f"""WITH {PARSED}
SELECT partition, "offset", event_id, broker_time FROM valid_pos
WHERE NOT regexp_full_match(event_id, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}')"""

NEW_EVENTS_ANTI_JOIN_SQL = f"""WITH {PARSED}
SELECT f.user_id, f.event_type, f.timestamp, f.event_id, f.event_date FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored_events s WHERE s.event_id = f.event_id AND s.event_date = f.event_date)"""

SILVER_LOG_RECONCILIATION_SQL = f"""WITH {PARSED},
l AS (SELECT DISTINCT event_id, event_date FROM firsts),
s AS (SELECT DISTINCT event_id, event_date FROM stored_events),
j AS (
  SELECT coalesce(l.event_date, s.event_date) AS event_date, l.event_id IS NOT NULL AS in_log,
         s.event_id IS NOT NULL AS in_stored
  FROM l FULL OUTER JOIN s ON l.event_id = s.event_id AND l.event_date = s.event_date
)
SELECT event_date, count(*) FILTER (WHERE in_log AND NOT in_stored) AS log_only,
       count(*) FILTER (WHERE in_stored AND NOT in_log) AS stored_only,
       count(*) FILTER (WHERE in_log AND in_stored) AS both
FROM j GROUP BY ALL"""

EVENT_TIME_SKEW_BY_PARTITION_SQL = f"""WITH {PARSED},
d AS (SELECT partition, date_trunc('hour', timezone('UTC', broker_time)) AS h, {_DELAY} AS skew FROM valid_pos)
SELECT partition, timezone('UTC', h) AS hour, count(*) AS messages, min(skew) AS min_skew_s,
       median(skew) AS median_skew_s, max(skew) AS max_skew_s, count(*) FILTER (WHERE skew < 0) AS ahead
FROM d GROUP BY ALL"""

BY_QUERY = {
    "event_time_skew_by_partition": EVENT_TIME_SKEW_BY_PARTITION_SQL,
    "parse_payloads": PARSE_PAYLOADS_SQL,
    "required_fields_filter": REQUIRED_FIELDS_FILTER_SQL,
    "dedup_events_batch": DEDUP_EVENTS_BATCH_SQL,
    "batch_window_counts": BATCH_WINDOW_COUNTS_SQL,
    "payload_validation_status": PAYLOAD_VALIDATION_STATUS_SQL,
    "next_offsets_after_run": NEXT_OFFSETS_AFTER_RUN_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "partition_offset_summary": PARTITION_OFFSET_SUMMARY_SQL,
    "bronze_replay_copies": BRONZE_REPLAY_COPIES_SQL,
    "topic_throughput_per_minute": TOPIC_THROUGHPUT_PER_MINUTE_SQL,
    "payload_size_profile": PAYLOAD_SIZE_PROFILE_SQL,
    "ingest_funnel_daily": INGEST_FUNNEL_DAILY_SQL,
    "malformed_rate_hourly": MALFORMED_RATE_HOURLY_SQL,
    "payload_field_drift": PAYLOAD_FIELD_DRIFT_SQL,
    "arrival_delay_stats": ARRIVAL_DELAY_STATS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "late_rows_dropped": LATE_ROWS_DROPPED_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "conflicting_event_ids": CONFLICTING_EVENT_IDS_SQL,
    "unknown_event_types": UNKNOWN_EVENT_TYPES_SQL,
    "malformed_event_ids": MALFORMED_EVENT_IDS_SQL,
    "new_events_anti_join": NEW_EVENTS_ANTI_JOIN_SQL,
    "silver_log_reconciliation": SILVER_LOG_RECONCILIATION_SQL,
}
