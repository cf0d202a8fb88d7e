-- uses: lock_events
SELECT seq, subscription_id, resource_group, lock_name, ts AS lifted_at, actor_id AS lifted_by,
    ts + INTERVAL 1 HOUR AS deadline
FROM lock_events
WINDOW history AS (PARTITION BY subscription_id, resource_group, lock_name ORDER BY ts, seq)
QUALIFY action = 'delete' AND lag(action) OVER history = 'create' AND deadline < coalesce(
    min(ts) FILTER (action = 'create')
        OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
    max(ts) OVER ()
)
