-- uses: allowlist_events
SELECT account, ip, action = 'add' AS active, ts AS changed_at, seq
FROM allowlist_events
QUALIFY row_number() OVER (PARTITION BY account, ip ORDER BY ts DESC, seq DESC) = 1
