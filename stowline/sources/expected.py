"""Expected results for this package's queries, implemented independently in DuckDB SQL.

The first constants are building blocks shared with the other packages' reference queries. DuckDB's JSON parser accepts
trailing commas, keeps the first of any duplicate keys and reformats decimals; the unit tests cover such input.
"""

EVENT_STRING_COLUMNS = (
    "id",
    "event_type",
    "username",
    "user_email",
    "user_type",
    "organization_name",
    "plan_name",
)
EVENT_COLUMNS = ", ".join([*EVENT_STRING_COLUMNS, "received_at"])
EVENT_KEYS = str([*EVENT_STRING_COLUMNS, "received_at"])
EVENT_MAX_LENGTHS = {
    name: 300 if name == "id" else 100 for name in EVENT_STRING_COLUMNS
}
_ORG_MAX_LENGTHS = {"organization_key": 300, "organization_name": 100}

IS_WATCHED = "file_path LIKE '%.json'"
IS_BATCH = f"{IS_WATCHED} AND file_path NOT LIKE '%/%'"


def is_time(expr: str) -> str:
    """Build a SQL predicate that checks whether a string is a valid timestamp."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"(regexp_full_match({expr}, '{pattern}') AND try_cast({expr} AS TIMESTAMP) IS NOT NULL)"


def documents(table: str) -> str:
    """Build SQL that adds each file's parsed JSON to a file table as ``doc`` (null if malformed)."""
    return f"SELECT *, (CASE WHEN json_valid(file_text) THEN file_text END)::JSON AS doc FROM {table}"


def build_array_elements_sql(table: str, *field_names: str) -> str:
    """Build SQL that returns one row per ``element`` of each JSON array file, with the given fields as strings."""
    field_exprs = "".join(f", element ->> '$.{name}' AS {name}" for name in field_names)
    return f"""
        SELECT *{field_exprs} FROM (
            SELECT file_path, landed_at, unnest(items) AS element, generate_subscripts(items, 1)::INT AS record_no
            FROM (SELECT file_path, landed_at, json_extract(doc, '$[*]') AS items FROM ({documents(table)})))"""


def build_file_validation_sql(
    table: str, max_lengths: dict[str, int], timestamp_col: str
) -> str:
    """Build SQL that returns each file's validation status and record counts."""
    error_conditions = [
        f"length({name}) > {limit}" for name, limit in max_lengths.items()
    ] + [f"{timestamp_col} <> '' AND NOT {is_time(timestamp_col)}"]
    return f"""
        SELECT file_path, landed_at, coalesce(records, 0) AS records, coalesce(bad, 0) AS bad,
            CASE WHEN NOT ({IS_BATCH}) THEN 'ignored' WHEN doc IS NULL THEN 'malformed'
                 WHEN json_type(doc) <> 'ARRAY' OR strays > 0 THEN 'wrong_shape'
                 WHEN bad > 0 THEN 'bad_values' ELSE 'sound' END AS verdict
        FROM ({documents(table)}) LEFT JOIN (
            SELECT file_path, count(*) AS records, count(*) FILTER (json_type(element) <> 'OBJECT') AS strays,
                count(*) FILTER ({" OR ".join(error_conditions)}) AS bad
            FROM ({build_array_elements_sql(table, *max_lengths, timestamp_col)}) GROUP BY 1) USING (file_path)"""


def _build_loaded_records_sql(
    table: str,
    string_cols: tuple[str, ...],
    max_lengths: dict[str, int],
    timestamp_col: str,
) -> str:
    string_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in string_cols)
    return f"""
        SELECT {string_exprs}, try_cast({timestamp_col} AS TIMESTAMP) AS {timestamp_col}, file_path, landed_at
        FROM ({build_array_elements_sql(table, *string_cols, timestamp_col)})
        WHERE file_path IN (SELECT file_path FROM ({build_file_validation_sql(table, max_lengths, timestamp_col)}) WHERE verdict = 'sound')"""


VALIDATED_EVENT_FILES = build_file_validation_sql(
    "event_files", EVENT_MAX_LENGTHS, "received_at"
)
VALIDATED_ORG_FILES = build_file_validation_sql(
    "org_files", _ORG_MAX_LENGTHS, "created_at"
)
LOADED_EVENTS = _build_loaded_records_sql(
    "event_files", EVENT_STRING_COLUMNS, EVENT_MAX_LENGTHS, "received_at"
)
LOADED_ORGS = _build_loaded_records_sql(
    "org_files", tuple(_ORG_MAX_LENGTHS), _ORG_MAX_LENGTHS, "created_at"
)
IN_LOADED_DAY = "received_at BETWEEN TIMESTAMP '2024-03-27' AND TIMESTAMP '2024-03-28'"


def build_message_validation_sql(source: str) -> str:
    """Build SQL that returns messages with string fields, plus the ``reason`` and ``column_name`` of any error."""
    field_exprs = ", ".join(
        f"doc ->> '$.{name}' AS {name}"
        for name in (*EVENT_STRING_COLUMNS, "received_at")
    )
    too_long_cases = " ".join(
        f"WHEN length({name}) > {limit} THEN '{name}'"
        for name, limit in EVENT_MAX_LENGTHS.items()
    )
    return f"""
        SELECT *, CASE {too_long_cases} END AS overlong,
            CASE WHEN doc IS NULL THEN 'malformed' WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                 WHEN absent IS NOT NULL THEN 'missing_key' WHEN overlong IS NOT NULL THEN 'too_long'
                 WHEN received_at IS NOT NULL AND NOT {is_time("received_at")} THEN 'bad_timestamp' END AS reason,
            CASE reason WHEN 'missing_key' THEN absent WHEN 'too_long' THEN overlong
                 WHEN 'bad_timestamp' THEN 'received_at' END AS column_name
        FROM (
            SELECT *, {field_exprs}, list_filter({EVENT_KEYS}, lambda k: NOT list_contains(json_keys(doc), k))[1] AS absent
            FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM {source}))"""


def build_valid_messages_sql(source: str) -> str:
    """Build SQL that returns the valid messages with typed columns."""
    projection = "* REPLACE (try_cast(received_at AS TIMESTAMP) AS received_at)"
    return f"SELECT {projection} FROM ({build_message_validation_sql(source)}) WHERE reason IS NULL"


VALIDATED_MESSAGES = build_message_validation_sql("event_messages")
QUEUED_EVENTS = build_valid_messages_sql("event_messages")

_ALL_OBJECTS = "bool_and(json_type(element) = 'OBJECT') OVER (PARTITION BY file_path)"

JSON_SCAN = f"""
    SELECT file_path, record_no, organization_key, organization_name, created_at
    FROM ({build_array_elements_sql("org_files", *_ORG_MAX_LENGTHS, "created_at")}) QUALIFY {_ALL_OBJECTS}"""

JSON_DIR_SCAN = f"""
    SELECT file_path, record_no, {EVENT_COLUMNS}
    FROM ({build_array_elements_sql("event_files", *EVENT_STRING_COLUMNS, "received_at")}) WHERE {IS_BATCH} QUALIFY {_ALL_OBJECTS}"""

TIMED_EVENT_RECORDS = _build_loaded_records_sql(
    "event_files", EVENT_STRING_COLUMNS, {}, "received_at"
)

CONFORM_TYPES = f"SELECT {EVENT_COLUMNS}, file_path FROM ({LOADED_EVENTS})"

PROJECT_DECLARED = f"""
    SELECT message_id, {EVENT_COLUMNS} FROM ({VALIDATED_MESSAGES}) WHERE json_type(doc) = 'OBJECT' AND absent IS NULL"""

PARSE_TIMESTAMP = f"""
    SELECT message_id, m.received_at AS raw_value,
        CASE WHEN {is_time("m.received_at")} THEN try_cast(m.received_at AS TIMESTAMP) END AS received_at
    FROM ({VALIDATED_MESSAGES}) m WHERE m.received_at IS NOT NULL"""

JSON_DECODE = f"SELECT message_id, {EVENT_COLUMNS} FROM ({QUEUED_EVENTS})"

EMPTY_TO_NULL = f"""
    SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in EVENT_STRING_COLUMNS)}, received_at FROM raw_events"""

FILTER_DAY = f"SELECT * FROM raw_events WHERE {IN_LOADED_DAY}"

CSV_EXPORT = EMPTY_TO_NULL

JDBC_LOAD = f"""
    SELECT * FROM raw_events
    WHERE ({" OR ".join(f"length({name}) > {limit}" for name, limit in EVENT_MAX_LENGTHS.items())}) IS NOT TRUE"""
