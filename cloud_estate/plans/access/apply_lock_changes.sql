-- uses: lock_events
SELECT subscription_id, resource_group, lock_name, action = 'create' AS active,
    if(active, lock_type, NULL) AS lock_type, ts AS changed_at, actor_id AS changed_by,
    count(*) OVER same_lock AS event_count
FROM lock_events
WINDOW same_lock AS (PARTITION BY subscription_id, resource_group, lock_name)
QUALIFY row_number() OVER (same_lock ORDER BY ts DESC, seq DESC) = 1
