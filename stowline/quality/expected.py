"""Independent DuckDB reference queries that define the expected results of this package's audits."""

from stowline.models.expected import HAS_ACCOUNT
from stowline.plans.expected import UPSERT_BY_KEY
from stowline.sources.expected import (
    EMPTY_TO_NULL,
    EVENT_COLUMNS,
    VALIDATED_EVENT_FILES,
    EVENT_KEYS,
    EVENT_STRING_COLUMNS,
    IS_BATCH,
    IS_WATCHED,
    VALIDATED_MESSAGES,
    LOADED_EVENTS,
    LOADED_ORGS,
    VALIDATED_ORG_FILES,
    QUEUED_EVENTS,
    build_array_elements_sql,
    is_time,
)

FILE_VALIDATION_REPORT = f"""
    SELECT dataset, file_path, verdict,
        if(verdict IN ('sound', 'bad_values'), records, NULL) AS record_count,
        if(verdict IN ('sound', 'bad_values'), bad, NULL) AS bad_record_count
    FROM (SELECT 'events' AS dataset, * FROM ({VALIDATED_EVENT_FILES})
          UNION ALL SELECT 'orgs', * FROM ({VALIDATED_ORG_FILES}))"""

RECORD_VIOLATIONS = f"""
    SELECT file_path, record_no, column_name, if(column_name = 'received_at', 'bad_timestamp', 'too_long') AS fault,
        raw_value, length(raw_value)::INT AS value_length
    FROM (
        SELECT file_path, record_no, unnest({EVENT_KEYS}) AS column_name, unnest([{EVENT_COLUMNS}]) AS raw_value
        FROM ({build_array_elements_sql("event_files", *EVENT_STRING_COLUMNS, "received_at")}) WHERE {IS_BATCH})
    WHERE raw_value <> '' AND CASE column_name WHEN 'received_at' THEN NOT {is_time("raw_value")}
        WHEN 'id' THEN length(raw_value) > 300 ELSE length(raw_value) > 100 END"""

REPLAYED_FILES = f"""
    SELECT file_path, first(file_path) OVER (PARTITION BY file_text ORDER BY landed_at, file_path) AS original_path,
        count(*) OVER (PARTITION BY file_text) AS group_size, strlen(file_text) AS text_bytes
    FROM event_files WHERE {IS_WATCHED} QUALIFY file_path <> original_path"""

FILE_PRECEDENCE_AUDIT = f"""
    SELECT file_path AS losing_file, winning_file, count(DISTINCT received_at) AS shared_instants,
        count(*) AS dropped_rows, count(*) FILTER (last_copy <> winning_file) AS lost_rows
    FROM (
        SELECT *, max(file_path) OVER (PARTITION BY received_at) AS winning_file,
            max(file_path) OVER (PARTITION BY {EVENT_COLUMNS}) AS last_copy
        FROM ({LOADED_EVENTS}) WHERE received_at IS NOT NULL)
    WHERE file_path <> winning_file GROUP BY 1, 2"""

SOURCE_MASTER_RECONCILIATION = f"""
    WITH source AS (SELECT DISTINCT {EVENT_COLUMNS} FROM ({LOADED_EVENTS})),
    master AS (SELECT DISTINCT * FROM ({EMPTY_TO_NULL}))
    SELECT received_at::DATE AS event_day,
        count(*) FILTER (part = 1) AS source_rows, count(*) FILTER (part = 2) AS master_rows,
        count(*) FILTER (part = 3) AS only_in_source, count(*) FILTER (part = 4) AS only_in_master
    FROM (
        SELECT 1 AS part, * FROM source UNION ALL SELECT 2, * FROM master
        UNION ALL SELECT 3, * FROM (SELECT * FROM source EXCEPT SELECT * FROM master)
        UNION ALL SELECT 4, * FROM (SELECT * FROM master EXCEPT SELECT * FROM source))
    GROUP BY 1"""

BATCH_STREAM_RECONCILIATION = f"""
    SELECT {EVENT_COLUMNS}, min(route) AS found_in, count(*) AS copies FROM (
        SELECT {EVENT_COLUMNS}, 'batch' AS route FROM ({LOADED_EVENTS})
        UNION ALL
        SELECT {", ".join(f"nullif({name}, '')" for name in EVENT_STRING_COLUMNS)}, received_at, 'stream' FROM ({QUEUED_EVENTS}))
    GROUP BY ALL HAVING count(DISTINCT route) = 1"""


def _build_first_per_key_sql(organizations: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT organization_key AS key, nullif(organization_name, '') AS name, created_at
            FROM {organizations} WHERE organization_key <> '')
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY created_at NULLS LAST, name NULLS LAST) = 1"""


ORG_SNAPSHOT_DIFF = f"""
    SELECT coalesce(o.key, n.key) AS organization_key,
        CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        o.name AS old_name, n.name AS new_name, o.created_at AS old_created_at, n.created_at AS new_created_at
    FROM ({_build_first_per_key_sql("raw_orgs")}) o FULL JOIN ({_build_first_per_key_sql(f"({LOADED_ORGS})")}) n ON o.key = n.key
    WHERE o.key IS DISTINCT FROM n.key OR o.name IS DISTINCT FROM n.name
        OR o.created_at IS DISTINCT FROM n.created_at"""

UPSERT_CHANGE_FEED = f"""
    SELECT {EVENT_COLUMNS}, count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
    FROM (SELECT *, false AS is_new FROM raw_events UNION ALL SELECT *, true FROM ({UPSERT_BY_KEY}))
    GROUP BY ALL HAVING copies_before <> copies_after"""

UPSERT_LOSS_AUDIT = """
    SELECT m.*,
        (SELECT count(*) FROM raw_events o WHERE o.received_at = m.received_at) AS master_rows_at_instant,
        (SELECT count(*) FROM raw_events_delta d WHERE d.received_at = m.received_at) AS delta_rows_at_instant
    FROM raw_events m
    WHERE received_at IN (SELECT received_at FROM raw_events_delta) AND NOT EXISTS (
        SELECT 1 FROM raw_events_delta d WHERE d.received_at = m.received_at AND d.id IS NOT DISTINCT FROM m.id)"""


def _build_unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    return f"""
        SELECT '{table}' AS table_name, unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]) AS value
        FROM {table}"""


COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM (
            {_build_unpivot_sql("raw_events", EVENT_STRING_COLUMNS)} UNION ALL {_build_unpivot_sql("raw_events_delta", EVENT_STRING_COLUMNS)}
            UNION ALL {_build_unpivot_sql("raw_orgs", ("organization_key", "organization_name"))}))
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
        max(length(value))::INT AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
        nullif(max(frequency), 0) AS top_count
    FROM cells GROUP BY 1, 2"""

HEAVY_KEYS = f"""
    SELECT column_name, value AS key_value, count(*) AS approx_count, (SELECT count(*) FROM raw_events) AS total_rows
    FROM ({_build_unpivot_sql("raw_events", ("id", "username", "user_email", "organization_name"))})
    WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(*) * 200 >= (SELECT count(*) FROM raw_events)"""

LOAD_GAP_DETECTION = """
    WITH hourly AS (SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n FROM raw_events GROUP BY 1),
    dense AS (
        SELECT hour_start, coalesce(n, 0) AS n
        FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
              FROM hourly)
        LEFT JOIN hourly USING (hour_start))
    SELECT *, usual_count >= 5 AND event_count * 4 < usual_count AS is_gap FROM (
        SELECT hour_start, n AS event_count, list_median([
            lag(n, 168, 0) OVER clock, lag(n, 336, 0) OVER clock, lag(n, 504, 0) OVER clock, lag(n, 672, 0) OVER clock
        ])::DOUBLE AS usual_count
        FROM dense WINDOW clock AS (ORDER BY hour_start))
    WHERE event_count > 0 OR usual_count > 0"""

LIFECYCLE_VIOLATIONS = f"""
    SELECT *, CASE
            WHEN previous_type IS NULL AND event_type <> 'user_added' THEN 'no_start'
            WHEN event_type = 'user_added' AND previous_type IN ('user_added', 'user_changed') THEN 'added_while_live'
            WHEN previous_type = 'user_removed' AND event_type <> 'user_added' THEN 'after_removal' END AS violation
    FROM (
        SELECT *, lag(event_type) OVER (PARTITION BY id ORDER BY received_at, event_type) AS previous_type
        FROM (SELECT DISTINCT id, received_at, event_type FROM raw_events
              WHERE {HAS_ACCOUNT} AND event_type IN ('user_added', 'user_changed', 'user_removed')))
    WHERE violation IS NOT NULL"""

SCHEMA_DRIFT_REPORT = f"""
    SELECT published_at::DATE AS publish_day, field_name,
        CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
             WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
        list_contains({EVENT_KEYS}, field_name) AS is_declared,
        count(*) AS message_count, min(message_id) AS first_message_id
    FROM (
        SELECT *, json_type(doc, '$."' || field_name || '"') AS kind FROM (
            SELECT message_id, published_at, doc, unnest(list_distinct(json_keys(doc) || {EVENT_KEYS})) AS field_name
            FROM ({VALIDATED_MESSAGES}) WHERE json_type(doc) = 'OBJECT'))
    GROUP BY 1, 2, 3, 4"""
