-- Who was active on which day, in which role and organisation.
SELECT DISTINCT CAST(received_at AS DATE) AS event_day, username, user_type, organization_name
FROM {staging.raw_events}
