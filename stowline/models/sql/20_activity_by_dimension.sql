-- Daily activity in total, by organisation and by user type. Unlike the measures of the fact table,
-- activity_count can be summed within a dimension.
SELECT
    event_day,
    CASE
        WHEN GROUPING(organization_name) = 0 THEN 'organization_name'
        WHEN GROUPING(user_type) = 0 THEN 'user_type'
        ELSE 'all'
    END AS dimension_name,
    COALESCE(organization_name, user_type) AS dimension_value,
    COUNT(*) AS activity_count,
    COUNT(DISTINCT username) AS unique_users
FROM {modelled.daily_activity}
WHERE event_day IS NOT NULL
GROUP BY GROUPING SETS ((event_day), (event_day, organization_name), (event_day, user_type))
