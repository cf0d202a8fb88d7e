-- uses: allowlist_events
SELECT account, ip, ts AS added_at, seq, actor_id AS added_by
FROM allowlist_events
WHERE ts <= TIMESTAMP '2025-03-17'
QUALIFY row_number() OVER (PARTITION BY account, ip ORDER BY ts DESC, seq DESC) = 1
    AND action = 'add'
