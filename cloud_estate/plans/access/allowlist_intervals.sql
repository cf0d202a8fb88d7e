-- uses: allowlist_events, each_request
WITH periods AS (
    SELECT account, ip, seq AS open_seq, ts AS opened_at,
        min(ts) FILTER (action = 'remove')
            OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
    FROM allowlist_events
    WINDOW history AS (PARTITION BY account, ip ORDER BY ts, seq)
    QUALIFY action = 'add' AND lag(action, 1, 'remove') OVER history = 'remove'
)
SELECT *, (
    SELECT count(*) FROM each_request
    WHERE account = p.account AND ip = p.ip AND ts >= opened_at
        AND (closed_at IS NULL OR ts < closed_at)
) AS request_count
FROM periods p
