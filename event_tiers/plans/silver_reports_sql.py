"""DuckDB SQL stating what the Silver and Gold reports return, over views named like the tables."""

from event_tiers.plans.log_reports_sql import window_start_sql

DAILY_ACTIVE_USERS_SQL = """SELECT event_date, count(DISTINCT user_id) AS active_users
FROM stored_events GROUP BY event_date"""

USER_DAILY_ACTIVITY_SQL = """SELECT event_date, user_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM stored_events WHERE user_id IS NOT NULL GROUP BY ALL"""

TOP_USERS_PER_DAY_SQL = """WITH c AS (
  SELECT event_date, user_id, count(*) AS events FROM stored_events WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, events
FROM c QUALIFY rank <= 10"""

EVENT_TYPE_SHARE_DAILY_SQL = """WITH c AS (
  SELECT event_date, event_type, count(*) AS events FROM stored_events GROUP BY event_date, event_type
)
SELECT event_date, event_type, events, events / sum(events) OVER (PARTITION BY event_date) AS share FROM c"""

PURCHASE_CONVERSION_DAILY_SQL = """WITH f AS (
  SELECT event_date, user_id, bool_or(event_type = 'view') AS v, bool_or(event_type = 'purchase') AS p
  FROM stored_events WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT event_date, count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE v AND p) AS buyers,
       count(*) FILTER (WHERE v AND p) / count(*) FILTER (WHERE v) AS conversion
FROM f GROUP BY event_date HAVING count(*) FILTER (WHERE v) > 0"""

NEW_USERS_DAILY_SQL = """WITH u AS (SELECT DISTINCT event_date, user_id FROM stored_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(event_date) AS first_date FROM u GROUP BY user_id)
SELECT u.event_date, count(*) FILTER (WHERE u.event_date = f.first_date) AS new_users, count(*) AS active_users
FROM u JOIN f USING (user_id) GROUP BY u.event_date"""

USER_EVENT_HISTORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY timestamp, event_id, event_date) AS BIGINT) AS seq,
       event_id, event_type, timestamp, event_date
FROM stored_events WHERE user_id = 4242"""

CATEGORY_DAILY_COUNTS_SQL = """SELECT s.event_date, c.category, count(*) AS events
FROM stored_events s LEFT JOIN event_types c ON s.event_type = c.event_type GROUP BY ALL"""

HOURLY_EVENT_COUNTS_SQL = f"""SELECT {window_start_sql('timestamp', 3_600_000_000)} AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS event_count
FROM stored_events GROUP BY ALL"""

GOLD_WINDOW_COUNTS_SQL = f"""SELECT {window_start_sql('timestamp', 600_000_000)} AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS event_count
FROM stored_events GROUP BY ALL"""

CLOSED_WINDOW_COUNTS_SQL = f"""WITH c AS ({GOLD_WINDOW_COUNTS_SQL})
SELECT * FROM c
WHERE window_end <= (SELECT max(timestamp) - INTERVAL 10 MINUTE FROM stored_events)"""

ZERO_FILLED_WINDOW_COUNTS_SQL = f"""WITH r AS (
  SELECT * FROM stored_events
  WHERE timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'
),
types AS (SELECT DISTINCT event_type FROM r),
grid AS (
  SELECT generate_series AS window_start
  FROM generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-03-31 23:50:00+00', INTERVAL 10 MINUTE)
),
c AS (SELECT {window_start_sql('timestamp', 600_000_000)} AS window_start, event_type, count(*) AS n FROM r GROUP BY ALL)
SELECT g.window_start, g.window_start + INTERVAL 10 MINUTE AS window_end, t.event_type,
       coalesce(c.n, 0) AS event_count
FROM grid g CROSS JOIN types t
LEFT JOIN c ON c.window_start = g.window_start AND c.event_type = t.event_type"""

BUSINESS_RULE_VIOLATIONS_SQL = """SELECT 'known_active_type' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE event_type NOT IN (SELECT event_type FROM event_types WHERE is_active)) AS failed
FROM stored_events
UNION ALL
SELECT 'plausible_time', count(*),
       count(*) FILTER (WHERE NOT (timestamp >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
                                   AND timestamp < TIMESTAMPTZ '2100-01-01 00:00:00+00'))
FROM stored_events
UNION ALL
SELECT 'user_present', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM stored_events"""

TABLE_PREVIEW_SQL = """SELECT user_id, event_type, timestamp, event_id, event_date FROM stored_events
ORDER BY event_id, event_date, timestamp LIMIT 20"""

SILVER_PARTITION_PROFILE_SQL = """SELECT event_date, count(*) AS n_rows, count(DISTINCT event_id) AS distinct_ids,
       count(*) FILTER (WHERE user_id IS NULL) AS null_users, min(timestamp) AS min_time, max(timestamp) AS max_time
FROM stored_events GROUP BY event_date"""

STORED_DUPLICATE_IDS_SQL = """SELECT event_id, list_sort(list(DISTINCT event_date)) AS dates,
       CAST(count(DISTINCT event_date) AS INTEGER) AS n_dates, count(*) AS n_rows
FROM stored_events GROUP BY event_id HAVING count(DISTINCT event_date) >= 2"""

GOLD_SERVE_CURRENT_SQL = """SELECT query_id, window_start, window_end, event_type, event_count, batch_id
FROM window_snapshots
QUALIFY row_number() OVER (PARTITION BY query_id, window_start, event_type ORDER BY batch_id DESC, written_at) = 1"""

GOLD_DUPLICATE_BATCHES_SQL = """WITH w AS (
  SELECT query_id, batch_id, written_at, count(*) AS n_rows,
         list_sort(list(concat_ws('|', epoch_us(window_start), event_type, event_count))) AS rows_list
  FROM window_snapshots GROUP BY ALL
),
f AS (
  SELECT query_id, batch_id, min(written_at) AS first_at, count(*) AS writes
  FROM w GROUP BY ALL HAVING count(*) >= 2
)
SELECT f.query_id, f.batch_id, f.writes, any_value(w0.n_rows) AS rows_per_write,
       bool_and(w.rows_list = w0.rows_list) AS identical
FROM f
JOIN w w0 ON w0.query_id = f.query_id AND w0.batch_id = f.batch_id AND w0.written_at = f.first_at
JOIN w ON w.query_id = f.query_id AND w.batch_id = f.batch_id
GROUP BY f.query_id, f.batch_id, f.writes"""

INCREMENTAL_SILVER_FEED_SQL = """SELECT user_id, event_type, timestamp, event_id, event_date FROM stored_events"""

SESSION_WINDOWS_PER_USER_SQL = """WITH g AS (
  SELECT *, timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE AS pause
  FROM stored_events WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)
),
s AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS session FROM g)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS length_s, count(*) AS events
FROM s GROUP BY user_id, session"""

USER_RETENTION_DAILY_SQL = """WITH d AS (SELECT DISTINCT user_id, event_date FROM stored_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(event_date) AS cohort_date FROM d GROUP BY ALL),
n AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_date, CAST(date_diff('day', cohort_date, event_date) AS INTEGER) AS day_number, cohort_size,
       count(*) AS active_users, count(*) / any_value(cohort_size) AS retention
FROM d JOIN c USING (user_id) JOIN n USING (cohort_date) GROUP BY ALL"""

BY_QUERY = {
    "session_windows_per_user": SESSION_WINDOWS_PER_USER_SQL,
    "user_retention_daily": USER_RETENTION_DAILY_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
    "top_users_per_day": TOP_USERS_PER_DAY_SQL,
    "event_type_share_daily": EVENT_TYPE_SHARE_DAILY_SQL,
    "purchase_conversion_daily": PURCHASE_CONVERSION_DAILY_SQL,
    "new_users_daily": NEW_USERS_DAILY_SQL,
    "user_event_history": USER_EVENT_HISTORY_SQL,
    "category_daily_counts": CATEGORY_DAILY_COUNTS_SQL,
    "hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
    "gold_window_counts": GOLD_WINDOW_COUNTS_SQL,
    "batch_gold_counts": GOLD_WINDOW_COUNTS_SQL,
    "closed_window_counts": CLOSED_WINDOW_COUNTS_SQL,
    "zero_filled_window_counts": ZERO_FILLED_WINDOW_COUNTS_SQL,
    "business_rule_violations": BUSINESS_RULE_VIOLATIONS_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "silver_partition_profile": SILVER_PARTITION_PROFILE_SQL,
    "stored_duplicate_ids": STORED_DUPLICATE_IDS_SQL,
    "gold_serve_current": GOLD_SERVE_CURRENT_SQL,
    "gold_duplicate_batches": GOLD_DUPLICATE_BATCHES_SQL,
    "incremental_silver_feed": INCREMENTAL_SILVER_FEED_SQL,
}
