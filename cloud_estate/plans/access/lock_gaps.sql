-- uses: lock_events
WITH lock_states AS (
    SELECT e.seq, h.lock_name, last(h.protects ORDER BY h.ts, h.seq) AS protects
    FROM lock_events e JOIN lock_events h USING (subscription_id, resource_group)
    WHERE (h.ts, h.seq) <= (e.ts, e.seq)
    GROUP BY ALL
), group_states AS (
    SELECT seq, bool_or(protects) AS protected FROM lock_states GROUP BY ALL
)
SELECT subscription_id, resource_group, seq AS start_seq, ts AS started_at, actor_id AS lifted_by,
    min(ts) FILTER (protected) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        AS ended_at,
    date_sub('second', ts, ended_at) AS gap_seconds
FROM lock_events JOIN group_states USING (seq)
WINDOW history AS (PARTITION BY subscription_id, resource_group ORDER BY ts, seq)
QUALIFY NOT protected AND lag(protected) OVER history
