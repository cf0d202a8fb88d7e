SELECT DISTINCT account, ip, ts AT TIME ZONE 'UTC' AS ts, seq, action, actor_id,
    CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_date
FROM control_events
WHERE action IN ('add', 'remove') AND account IS NOT NULL AND ip IS NOT NULL
