"""Independent DuckDB reference SQL that defines the expected results of this package's queries."""

ATTRIBUTES = "username, user_email, user_type, organization_name, plan_name"
HAS_ACCOUNT = "id <> '' AND received_at IS NOT NULL"
IS_REMOVAL = "(event_type IS NOT DISTINCT FROM 'user_removed')"
_ORDER = ["received_at", "event_type", *ATTRIBUTES.split(", ")]
EARLIEST_FIRST = ", ".join(f"{name} NULLS FIRST" for name in _ORDER)
LATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in _ORDER)

ORG_DIRECTORY = """
    SELECT * FROM raw_orgs QUALIFY row_number() OVER (
        PARTITION BY organization_name ORDER BY created_at NULLS LAST, organization_key NULLS LAST) = 1"""


def build_facts_sql(events_sql: str) -> str:
    """Build the fact table SQL over the events returned by ``events_sql``."""
    return f"""
        SELECT day AS received_at, organization_name, user_type,
            if(day IS NULL, NULL, count(*) OVER (PARTITION BY day)) AS total_events_by_date,
            if(day IS NULL, NULL, count(DISTINCT username) OVER (PARTITION BY day))
                AS total_events_by_date_unique_users,
            if(day IS NULL, NULL, count(*) OVER (PARTITION BY day, organization_name)) AS total_events_by_date_by_org,
            if(day IS NULL, NULL, count(*) OVER (PARTITION BY day, user_type)) AS total_events_by_date_by_usertype
        FROM (SELECT DISTINCT received_at::DATE AS day, username, user_type, organization_name FROM ({events_sql}))"""


FACTS_IN_DAY_ORDER = (
    f"{build_facts_sql('SELECT * FROM raw_events')} ORDER BY 1 NULLS LAST"
)

DISTINCT_ACTIVITY = """
    SELECT DISTINCT received_at::DATE AS event_day, username, user_type, organization_name FROM raw_events"""

COUNT_BY_DAY = f"SELECT event_day, count(*) AS total_events_by_date FROM ({DISTINCT_ACTIVITY}) GROUP BY ALL"

COUNT_BY_DAY_USERTYPE = f"""
    SELECT event_day, user_type, count(*) AS total_events_by_date_by_usertype FROM ({DISTINCT_ACTIVITY}) GROUP BY ALL"""

COUNT_BY_DAY_ORG = f"""
    SELECT event_day, organization_name, count(*) AS total_events_by_date_by_org
    FROM ({DISTINCT_ACTIVITY}) GROUP BY ALL"""

UNIQUE_USERS_BY_DAY = f"""
    SELECT event_day, count(DISTINCT username) AS total_events_by_date_unique_users
    FROM ({DISTINCT_ACTIVITY}) GROUP BY ALL"""

_BY_USER_TYPE = "count(*) OVER (PARTITION BY event_day, user_type) AS total_events_by_date_by_usertype"
_BY_ORG = "count(*) OVER (PARTITION BY event_day, organization_name) AS total_events_by_date_by_org"

ACTIVITY_WITH_USER_TYPE_TOTAL = f"SELECT *, {_BY_USER_TYPE} FROM ({DISTINCT_ACTIVITY})"

ACTIVITY_WITH_ORG_TOTAL = f"SELECT *, {_BY_ORG} FROM ({DISTINCT_ACTIVITY})"

ACTIVITY_WITH_DAY_TOTALS = f"""
    SELECT * FROM ({DISTINCT_ACTIVITY})
    LEFT JOIN ({COUNT_BY_DAY}) USING (event_day) LEFT JOIN ({UNIQUE_USERS_BY_DAY}) USING (event_day)"""

ACTIVITY_WITH_DIMENSION_TOTALS = f"""
    SELECT *, {_BY_ORG}, {_BY_USER_TYPE} FROM ({DISTINCT_ACTIVITY}) WHERE event_day IS NOT NULL"""

TIMESTAMP_TO_DAY = "SELECT *, received_at::DATE AS event_day FROM raw_events"

DAY_BOUNDS = f"""
    SELECT event_day, count(*) AS event_count, event_day::TIMESTAMP AS day_start, (event_day + 1)::TIMESTAMP AS day_end
    FROM ({TIMESTAMP_TO_DAY}) WHERE event_day IS NOT NULL GROUP BY event_day"""

LABELLED_EVENTS = """
    SELECT * REPLACE (
        coalesce(user_type, 'none') AS user_type, coalesce(organization_name, 'none') AS organization_name)
    FROM raw_events"""

DAILY_EVENT_ROLLUP = f"""
    SELECT event_day, ['org_user_type', 'org', 'user_type', 'day'][grouping(organization_name, user_type) + 1] AS grain,
        organization_name, user_type,
        count(*) AS event_count, count(DISTINCT username) AS unique_usernames, count(DISTINCT id) AS unique_ids
    FROM ({TIMESTAMP_TO_DAY}) WHERE event_day IS NOT NULL GROUP BY event_day, CUBE (organization_name, user_type)"""

TOP_ORGS_BY_DAY = f"""
    WITH counts AS (
        SELECT event_day, organization_name, count(*) AS n, sum(count(*)) OVER (PARTITION BY event_day) AS total
        FROM ({DISTINCT_ACTIVITY}) WHERE event_day IS NOT NULL GROUP BY 1, 2)
    SELECT c.event_day,
        (row_number() OVER (PARTITION BY c.event_day ORDER BY c.n DESC, c.organization_name))::INT AS day_rank,
        c.organization_name, c.n AS activity_count, c.n / c.total AS day_share, coalesce(p.n, 0) AS previous_day_count
    FROM counts c LEFT JOIN counts p ON p.event_day = c.event_day - 1 AND p.organization_name = c.organization_name
    WHERE c.organization_name IS NOT NULL QUALIFY day_rank <= 10"""

ROLLING_ACTIVE_USERS = f"""
    WITH visits AS (
        SELECT DISTINCT event_day AS day, username, min(event_day) OVER (PARTITION BY username) AS first_day
        FROM ({TIMESTAMP_TO_DAY}) WHERE event_day IS NOT NULL)
    SELECT event_day,
        count(DISTINCT username) FILTER (day = event_day) AS users_1d,
        count(DISTINCT username) FILTER (day > event_day - 7) AS users_7d,
        count(DISTINCT username) AS users_28d,
        count(DISTINCT username) FILTER (first_day = event_day) AS new_users
    FROM (SELECT DISTINCT day AS event_day FROM visits) JOIN visits ON day BETWEEN event_day - 27 AND event_day
    GROUP BY 1"""

USER_HISTORY = f"""
    WITH instants AS (
        SELECT id, received_at, {ATTRIBUTES}, {IS_REMOVAL} AS is_removed FROM raw_events WHERE {HAS_ACCOUNT}
        QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY {LATEST_FIRST}) = 1),
    starts AS (
        SELECT * FROM (SELECT *, json_array({ATTRIBUTES}, is_removed)::VARCHAR AS state FROM instants)
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY received_at))
    SELECT id, (row_number() OVER account)::INT AS version_no, {ATTRIBUTES}, is_removed,
        received_at AS valid_from, lead(received_at) OVER account AS valid_to
    FROM starts WINDOW account AS (PARTITION BY id ORDER BY received_at)"""

ORG_DAILY_SEATS = f"""
    WITH stays AS (
        SELECT *, received_at::DATE AS since, lead(received_at::DATE) OVER (
            PARTITION BY id ORDER BY {EARLIEST_FIRST}) AS until
        FROM raw_events WHERE {HAS_ACCOUNT})
    SELECT seat_day, organization_name, plan_name, count(*) AS seats
    FROM (SELECT DISTINCT since AS seat_day FROM stays)
    JOIN stays ON seat_day >= since AND seat_day < coalesce(until, DATE 'infinity')
    WHERE NOT {IS_REMOVAL} GROUP BY ALL"""

ROLE_PLAN_TRANSITIONS = f"""
    WITH observed AS (
        SELECT *, unnest(['user_type', 'plan_name']) AS attribute_name, unnest([user_type, plan_name]) AS to_value
        FROM raw_events WHERE {HAS_ACCOUNT}),
    steps AS (
        SELECT *, lag(to_value) OVER account AS from_value, row_number() OVER account AS place
        FROM observed WINDOW account AS (PARTITION BY id, attribute_name ORDER BY {EARLIEST_FIRST}))
    SELECT date_trunc('week', received_at)::DATE AS week_start, attribute_name, from_value, to_value,
        count(*) AS transition_count, count(DISTINCT id) AS account_count
    FROM steps WHERE place > 1 AND from_value IS DISTINCT FROM to_value GROUP BY ALL"""

SIGNUP_COHORT_RETENTION = f"""
    WITH weekly AS (SELECT *, date_trunc('week', received_at)::DATE AS monday FROM raw_events WHERE {HAS_ACCOUNT}),
    cohorts AS (
        SELECT id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
        FROM weekly WHERE event_type = 'user_added' GROUP BY id)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, cohort_size,
        count(DISTINCT id) AS active_accounts, count(DISTINCT id) / cohort_size AS retention
    FROM cohorts JOIN weekly USING (id) WHERE monday >= cohort_week AND NOT {IS_REMOVAL} GROUP BY 1, 2, 3"""

IDENTITY_CLUSTERS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT id, CASE WHEN user_email LIKE '%@%' THEN lower(trim(user_email, ' ')) END AS address
        FROM raw_events WHERE id <> ''),
    hubs AS (SELECT id, min(id) OVER (PARTITION BY address) AS hub FROM uses WHERE address IS NOT NULL),
    links AS (SELECT id AS here, hub AS there FROM hubs UNION SELECT hub, id FROM hubs),
    reached(id, origin) AS (
        SELECT id, id FROM uses
        UNION SELECT there, origin FROM reached JOIN links ON here = id WHERE origin < there),
    members AS (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
    SELECT id, cluster_id, cluster_size, address_count FROM members JOIN (
        SELECT cluster_id, count(DISTINCT id) AS cluster_size, count(DISTINCT address) AS address_count
        FROM members JOIN uses USING (id) GROUP BY 1) USING (cluster_id)"""

EVENTS_WITH_ORGS = f"""
    SELECT e.*, organization_key, created_at AS org_created_at,
        CASE WHEN e.organization_name IS NULL THEN 'no_name' WHEN o.organization_name IS NULL THEN 'unknown'
             WHEN received_at < created_at THEN 'before_creation' ELSE 'matched' END AS match_status
    FROM raw_events e LEFT JOIN ({ORG_DIRECTORY}) o ON e.organization_name = o.organization_name"""

ORG_ACTIVITY_SUMMARY = """
    SELECT organization_name, registered IS NOT NULL AS is_registered, created_at,
        coalesce(events, 0) AS event_count, coalesce(users, 0) AS unique_users, coalesce(days, 0) AS active_days,
        first_event_at, last_event_at
    FROM (SELECT organization_name, true AS registered, min(created_at) AS created_at FROM raw_orgs GROUP BY 1)
    FULL JOIN (
        SELECT organization_name, count(*) AS events, count(DISTINCT username) AS users,
            count(DISTINCT received_at::DATE) AS days,
            min(received_at) AS first_event_at, max(received_at) AS last_event_at
        FROM raw_events GROUP BY 1) USING (organization_name)
    WHERE organization_name IS NOT NULL"""
