"""Independent DuckDB reference queries that define the expected results of this package's queries."""

from stowline.models.expected import (
    ATTRIBUTES,
    HAS_ACCOUNT,
    IS_REMOVAL,
    ORG_DIRECTORY,
    build_facts_sql,
)
from stowline.plans.expected import build_latest_events_sql, build_upsert_sql
from stowline.sources.expected import (
    EVENT_COLUMNS,
    IS_WATCHED,
    VALIDATED_MESSAGES,
    QUEUED_EVENTS,
    build_array_elements_sql,
    documents,
    is_time,
    build_valid_messages_sql,
)

_PUBLISHED = f"""(
    SELECT file_path AS source_file, landed_at, record_no, element::VARCHAR AS body
    FROM ({build_array_elements_sql("event_files")}) WHERE {IS_WATCHED}
    UNION ALL
    SELECT file_path, landed_at, 1, file_text
    FROM ({documents("event_files")}) WHERE {IS_WATCHED} AND json_type(doc) = 'OBJECT')"""

STREAM_INGEST = f"SELECT {EVENT_COLUMNS} FROM ({build_valid_messages_sql(_PUBLISHED)})"

STREAM_INGEST_AND_MODEL = build_facts_sql(
    f"SELECT * FROM raw_events UNION ALL {STREAM_INGEST}"
)

STREAM_RESUME = f"""
    SELECT source_file, record_no, if(landed_at < TIMESTAMP '2024-04-01', 1, 2) AS run_no, {EVENT_COLUMNS}
    FROM ({build_valid_messages_sql(_PUBLISHED)})"""

STREAM_SPLIT_RECORDS = f"SELECT source_file, record_no, json_type(body) = 'OBJECT' AS is_object FROM {_PUBLISHED}"

STREAM_FILE_COUNTS = f"""
    SELECT file_path,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN json_type(doc) IN ('ARRAY', 'OBJECT') THEN lower(json_type(doc))
             ELSE 'scalar' END AS file_kind,
        (CASE file_kind WHEN 'array' THEN json_array_length(doc) WHEN 'object' THEN 1 ELSE 0 END)::BIGINT
            AS message_count
    FROM ({documents("event_files")}) WHERE {IS_WATCHED}"""

STREAM_ARCHIVE = f"""
    SELECT file_path, if({IS_WATCHED} AND json_valid(file_text), 'archive', 'landing') AS location FROM event_files"""

STREAM_BACKLOG = f"SELECT file_path, strlen(file_text) AS text_bytes FROM event_files WHERE {IS_WATCHED}"

STREAM_WATCH_DIR = STREAM_BACKLOG

STREAM_UPSERT_MASTER = build_upsert_sql(
    build_latest_events_sql("landed_at DESC, file_path DESC")
)

STREAM_CONSUME = f"SELECT {EVENT_COLUMNS} FROM ({QUEUED_EVENTS})"

STREAM_DEAD_LETTERS = f"""
    SELECT message_id, source_file, body, reason, column_name FROM ({VALIDATED_MESSAGES}) WHERE reason IS NOT NULL"""

DEAD_LETTER_RETRY = f"""
    SELECT * REPLACE (try_cast(received_at AS TIMESTAMP) AS received_at) FROM (
        SELECT {EVENT_COLUMNS} FROM ({VALIDATED_MESSAGES})
        WHERE coalesce(reason, 'too_long') = 'too_long' AND (received_at IS NULL OR {is_time("received_at")}))"""

STREAM_DEDUPE = f"SELECT DISTINCT {EVENT_COLUMNS} FROM ({QUEUED_EVENTS})"

STREAM_ENRICH_ORGS = f"""
    SELECT message_id, {EVENT_COLUMNS}, organization_key, (received_at::DATE - created_at::DATE)::INT AS org_age_days
    FROM ({QUEUED_EVENTS}) LEFT JOIN ({ORG_DIRECTORY}) USING (organization_name)"""

STREAM_DAILY_ACTIVITY = f"""
    SELECT received_at::DATE AS event_day, organization_name, count(*) AS event_count,
        count(DISTINCT [username, user_type]) AS activity_count, count(DISTINCT username) AS unique_users
    FROM ({QUEUED_EVENTS}) WHERE received_at IS NOT NULL GROUP BY 1, 2"""

STREAM_HOURLY_COUNTS = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, event_type, count(*) AS event_count,
        count(*) FILTER (published_at > received_at + INTERVAL 1 HOUR) AS late_count,
        max(published_at) AS last_published_at
    FROM ({QUEUED_EVENTS}) WHERE received_at IS NOT NULL GROUP BY 1, 2"""

STREAM_USER_STATE = f"""
    SELECT id, {ATTRIBUTES}, {IS_REMOVAL} AS is_removed, received_at AS last_event_at, message_id AS last_message_id
    FROM ({QUEUED_EVENTS}) WHERE {HAS_ACCOUNT}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1"""

STREAM_USER_SESSIONS = f"""
    WITH pauses AS (
        SELECT id, received_at, received_at - lag(received_at) OVER (PARTITION BY id ORDER BY received_at) AS pause
        FROM ({QUEUED_EVENTS}) WHERE {HAS_ACCOUNT}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY id ORDER BY received_at) AS session_no
        FROM pauses)
    SELECT id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS event_count
    FROM numbered GROUP BY id, session_no"""

STREAM_SHORT_LIVED_ACCOUNTS = f"""
    WITH events AS (SELECT id, event_type, received_at FROM ({QUEUED_EVENTS}) WHERE {HAS_ACCOUNT})
    SELECT DISTINCT id, a.received_at AS added_at, r.received_at AS removed_at,
        (epoch_us(r.received_at) - epoch_us(a.received_at)) // 1000000 AS lifetime_seconds
    FROM events a JOIN events r USING (id)
    WHERE a.event_type = 'user_added' AND r.event_type = 'user_removed'
        AND r.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 24 HOUR"""
