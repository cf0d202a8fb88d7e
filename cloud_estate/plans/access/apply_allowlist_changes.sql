-- uses: allowlist_events
WITH states AS (
    SELECT l.load_date, account, ip, action, seq, ts
    FROM (SELECT DISTINCT account, ip, load_date FROM allowlist_events) l
    JOIN allowlist_events e USING (account, ip)
    WHERE e.load_date <= l.load_date
    QUALIFY row_number() OVER (PARTITION BY account, ip, l.load_date ORDER BY ts DESC, seq DESC) = 1
)
SELECT load_date, account, ip, if(action = 'add', 'opened', 'closed') AS change, seq, ts AS event_ts
FROM states
QUALIFY action <> lag(action, 1, 'remove') OVER (PARTITION BY account, ip ORDER BY load_date)
