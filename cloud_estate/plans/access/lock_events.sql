SELECT DISTINCT subscription_id, resource_group, lock_name, ts AT TIME ZONE 'UTC' AS ts, seq,
    action, lock_type, actor_id,
    action = 'create' AND lock_type IS NOT DISTINCT FROM 'CanNotDelete' AS protects
FROM control_events
WHERE action IN ('create', 'delete') AND subscription_id IS NOT NULL
    AND resource_group IS NOT NULL AND lock_name IS NOT NULL
