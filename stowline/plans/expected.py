"""Expected results for this package's queries, implemented independently in DuckDB SQL."""

from stowline.models.expected import (
    ATTRIBUTES,
    DISTINCT_ACTIVITY,
    HAS_ACCOUNT,
    IS_REMOVAL,
    LATEST_FIRST,
    build_facts_sql,
)
from stowline.sources.expected import (
    CONFORM_TYPES,
    EVENT_COLUMNS,
    VALIDATED_EVENT_FILES,
    EVENT_STRING_COLUMNS,
    IN_LOADED_DAY,
    IS_BATCH,
    LOADED_EVENTS,
    LOADED_ORGS,
    VALIDATED_ORG_FILES,
    TIMED_EVENT_RECORDS,
    build_array_elements_sql,
    is_time,
)


def build_upsert_sql(delta_sql: str, key: str = "received_at") -> str:
    """Build SQL that returns the master table after upserting the rows of ``delta_sql``."""
    return f"""
        WITH delta AS ({delta_sql})
        SELECT {EVENT_COLUMNS} FROM raw_events ANTI JOIN delta USING ({key})
        UNION ALL SELECT {EVENT_COLUMNS} FROM delta"""


def build_latest_events_sql(order_by: str = "file_path DESC") -> str:
    """Build SQL that keeps each key's top-ranked loaded events by ``order_by``, plus all events with a null key."""
    return f"""
        SELECT * FROM ({LOADED_EVENTS})
        QUALIFY received_at IS NULL OR rank() OVER (PARTITION BY received_at ORDER BY {order_by}) = 1"""


_MASTER_AFTER_DAY = build_upsert_sql(
    f"SELECT * FROM ({build_latest_events_sql()}) WHERE {IN_LOADED_DAY}"
)

UPSERT_BY_KEY = build_upsert_sql("SELECT * FROM raw_events_delta")

UPSERT_BY_USER_ID = build_upsert_sql("SELECT * FROM raw_events_delta", key="id")

IMPORT_SOURCES = build_upsert_sql(build_latest_events_sql())

IMPORT_SINGLE_DELTA = build_upsert_sql(LOADED_EVENTS)

IMPORT_RERUN = f"{IMPORT_SOURCES} UNION ALL SELECT {EVENT_COLUMNS} FROM delta WHERE received_at IS NULL"

IMPORT_SOURCES_DAY = f"""
    SELECT 'raw_events_delta' AS table_name, {EVENT_COLUMNS} FROM ({LOADED_EVENTS}) WHERE {IN_LOADED_DAY}
    UNION ALL SELECT 'raw_events', * FROM ({_MASTER_AFTER_DAY})"""

FACT_EVENTS = build_facts_sql("SELECT * FROM raw_events")

FACT_EVENTS_INCREMENTAL = build_facts_sql(UPSERT_BY_KEY)

LOAD_AND_MODEL = build_facts_sql(IMPORT_SOURCES)

LOAD_AND_MODEL_DAY = build_facts_sql(_MASTER_AFTER_DAY)

IMPORT_ORGS_SNAPSHOT = f"""
    SELECT organization_key, organization_name, created_at FROM ({LOADED_ORGS})
    UNION ALL SELECT * FROM raw_orgs WHERE NOT EXISTS (SELECT 1 FROM ({VALIDATED_ORG_FILES}) WHERE verdict = 'sound')"""

IMPORT_CUSTOM_SPEC = rf"""
    SELECT nullif(r.id, '') AS id, try_cast(r.login_count AS INT) AS login_count, try_cast(r.sso AS BOOLEAN) AS sso,
        try_cast(r.seat_price AS DECIMAL(8, 2)) AS seat_price, try_cast(r.received_at AS TIMESTAMP) AS received_at
    FROM ({build_array_elements_sql("event_files", "id", "login_count", "sso", "seat_price", "received_at")}) r
    WHERE {IS_BATCH}
    QUALIFY bool_or(
        json_type(element) <> 'OBJECT' OR length(r.id) > 300 OR r.sso NOT IN ('', 'true', 'false')
        OR r.received_at <> '' AND NOT {is_time("r.received_at")}
        OR r.login_count <> '' AND (r.login_count !~ '[-+]?\d+' OR try_cast(r.login_count AS INT) IS NULL)
        OR r.seat_price <> '' AND (r.seat_price !~ '[-+]?[\d.]+' OR try_cast(r.seat_price AS DECIMAL(8, 2)) IS NULL)
    ) OVER (PARTITION BY file_path) IS NOT TRUE"""

_BILLING_COLUMNS = ("login_count", "sso", "seat_price")

SPEC_MIGRATION = rf"""
    WITH loaded AS (
        SELECT {", ".join(f"nullif(r.{name}, '') AS {name}" for name in EVENT_STRING_COLUMNS)},
            try_cast(r.received_at AS TIMESTAMP) AS received_at, try_cast(r.login_count AS INT) AS login_count,
            try_cast(r.sso AS BOOLEAN) AS sso, try_cast(r.seat_price AS DECIMAL(8, 2)) AS seat_price, file_path
        FROM ({build_array_elements_sql("event_files", *EVENT_STRING_COLUMNS, "received_at", *_BILLING_COLUMNS)}) r
        WHERE file_path IN (SELECT file_path FROM ({VALIDATED_EVENT_FILES}) WHERE verdict = 'sound')
        QUALIFY bool_or(
            r.sso NOT IN ('', 'true', 'false')
            OR r.login_count <> '' AND (r.login_count !~ '[-+]?\d+' OR try_cast(r.login_count AS INT) IS NULL)
            OR r.seat_price <> '' AND (r.seat_price !~ '[-+]?[\d.]+' OR try_cast(r.seat_price AS DECIMAL(8, 2)) IS NULL)
        ) OVER (PARTITION BY file_path) IS NOT TRUE)
    SELECT {EVENT_COLUMNS}, NULL AS login_count, NULL AS sso, NULL AS seat_price
    FROM raw_events ANTI JOIN loaded USING (received_at)
    UNION ALL SELECT * EXCLUDE (file_path) FROM loaded
    QUALIFY received_at IS NULL OR rank() OVER (PARTITION BY received_at ORDER BY file_path DESC) = 1"""

ATOMIC_TABLE_CHANGE = f"""
    SELECT 'after_failure' AS stage, {EVENT_COLUMNS} FROM raw_events
    UNION ALL SELECT 'after_recovery', {EVENT_COLUMNS} FROM raw_events ANTI JOIN raw_events_delta USING (received_at)
        WHERE (received_at < TIMESTAMP '2024-01-08') IS NOT TRUE
    UNION ALL SELECT 'after_recovery', {EVENT_COLUMNS} FROM raw_events_delta"""

WAREHOUSE_SQL_SCRIPT = f"""
    SELECT if(received_at < TIMESTAMP '2024-03-01', 'events_archive', 'raw_events') AS table_name,
        * REPLACE (nullif(plan_name, 'None') AS plan_name)
    FROM ({UPSERT_BY_KEY})"""

IMPORT_SCHEDULED_STRICT = f"""
    WITH runs AS (
        SELECT landed_at::DATE AS run_day, count(*) AS file_count, count(*) FILTER (verdict <> 'sound') AS unsound_files
        FROM ({VALIDATED_EVENT_FILES}) WHERE verdict <> 'ignored' GROUP BY 1),
    stored AS (
        SELECT received_at, DATE '-infinity' AS run_day FROM raw_events
        UNION ALL
        SELECT received_at, run_day FROM ({LOADED_EVENTS}) JOIN runs ON run_day = landed_at::DATE AND unsound_files = 0
        QUALIFY received_at IS NULL OR rank() OVER (PARTITION BY run_day, received_at ORDER BY file_path DESC) = 1),
    evicted AS (
        SELECT (SELECT min(run_day) FROM stored l WHERE l.received_at = s.received_at AND l.run_day > s.run_day) AS day
        FROM stored s),
    ledger AS (
        SELECT run_day, if(unsound_files = 0, 'loaded', 'failed') AS status, file_count, unsound_files,
            (SELECT count(*) FROM evicted WHERE day = r.run_day) AS deleted_rows,
            (SELECT count(*) FROM stored s WHERE s.run_day = r.run_day) AS inserted_rows
        FROM runs r)
    SELECT *, ((SELECT count(*) FROM raw_events) + sum(inserted_rows - deleted_rows) OVER (ORDER BY run_day))::BIGINT
        AS master_rows
    FROM ledger"""

BACKFILL_DATE_RANGE = f"""
    WITH source AS ({LOADED_EVENTS}), kept AS ({build_latest_events_sql()}),
    evicted AS (SELECT received_at FROM raw_events SEMI JOIN source USING (received_at)),
    ledger AS (
        SELECT load_day,
            (SELECT count(*) FROM source WHERE received_at::DATE = load_day) AS source_rows,
            (SELECT count(*) FROM evicted WHERE received_at::DATE = load_day) AS deleted_rows,
            (SELECT count(*) FROM kept WHERE received_at::DATE = load_day) AS inserted_rows
        FROM (SELECT DATE '2024-03-26' + n::INT AS load_day FROM range(8) t(n)))
    SELECT *, ((SELECT count(*) FROM raw_events) + sum(inserted_rows - deleted_rows) OVER (ORDER BY load_day))::BIGINT
        AS master_rows
    FROM ledger"""

EXTRACT_JSON_TO_CSV = f"""
    SELECT {", ".join(EVENT_STRING_COLUMNS)}, strftime(received_at, '%Y-%m-%d %H:%M:%S.%f') AS received_at
    FROM ({TIMED_EVENT_RECORDS}) WHERE {IN_LOADED_DAY}"""

ACTIVITY_REPORT_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY event_day NULLS LAST, organization_name, user_type) AS row_no, * FROM (
        SELECT event_day, coalesce(organization_name, 'none') AS organization_name,
            coalesce(user_type, 'none') AS user_type, count(*) AS activity_count
        FROM ({DISTINCT_ACTIVITY}) GROUP BY 1, 2, 3)"""

DELETE_BY_KEY = """
    SELECT * FROM raw_events ANTI JOIN (SELECT id FROM raw_events_delta WHERE event_type = 'user_removed') USING (id)"""

DEDUPE_MASTER = f"""
    SELECT *, count(*) AS copies FROM (
        SELECT {", ".join(f"nullif(nullif({name}, ''), 'None') AS {name}" for name in EVENT_STRING_COLUMNS)}, received_at
        FROM raw_events)
    GROUP BY ALL"""

MODEL_MATERIALIZE = f"""
    SELECT event_day, dimension_name, dimension_value,
        count(*) AS activity_count, count(DISTINCT username) AS unique_users
    FROM (
        SELECT *, unnest(['all', 'organization_name', 'user_type']) AS dimension_name,
            unnest([NULL, organization_name, user_type]) AS dimension_value
        FROM ({DISTINCT_ACTIVITY}) WHERE event_day IS NOT NULL)
    GROUP BY ALL"""

USER_STATE_MERGE = f"""
    SELECT id, {ATTRIBUTES}, {IS_REMOVAL} AS is_removed,
        min(received_at) OVER (PARTITION BY id) AS first_event_at, received_at AS last_event_at
    FROM (SELECT * FROM raw_events UNION ALL SELECT * FROM raw_events_delta) WHERE {HAS_ACCOUNT}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1"""

TABLE_FROM_SPEC = "SELECT * FROM raw_events_delta"

TABLE_FULL_REFRESH = CONFORM_TYPES

UNION_ALL = "SELECT * FROM raw_events UNION ALL SELECT * FROM raw_events_delta"

TABLE_APPEND = UNION_ALL

COMPACT_MASTER = UNION_ALL
