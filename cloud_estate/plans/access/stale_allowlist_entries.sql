-- uses: allowlist_events, each_request
WITH entries AS (
    SELECT account, ip, ts AS added_at, actor_id AS added_by
    FROM allowlist_events
    WHERE ts <= TIMESTAMP '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY account, ip ORDER BY ts DESC, seq DESC) = 1
        AND action = 'add'
), uses AS (
    SELECT account, ip, max(ts) AS last_used_at
    FROM each_request WHERE ts <= TIMESTAMP '2025-03-31' GROUP BY ALL
)
SELECT *,
    CAST(date_sub('day', greatest(added_at, last_used_at), TIMESTAMP '2025-03-31') AS INTEGER)
        AS idle_days
FROM entries LEFT JOIN uses USING (account, ip)
WHERE idle_days >= 7
