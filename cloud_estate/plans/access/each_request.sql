SELECT DISTINCT * REPLACE (
    ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at
)
FROM access_requests
