-- uses: scan_inventory, feed_lines, lock_events
WITH deletes AS (
    SELECT s.*, ts AS deleted_at
    FROM scan_inventory s JOIN feed_lines USING (line_id) WHERE op = 'delete'
), locks AS (
    SELECT line_id, lock_name, last(protects ORDER BY ts, seq) AS protects_now,
        bool_or(protects) AS protected_once
    FROM deletes JOIN lock_events USING (subscription_id, resource_group)
    WHERE ts <= deleted_at
    GROUP BY ALL
)
SELECT line_id, deployment_id, resource_key, deleted_at,
    count(*) FILTER (protects_now) AS lock_count,
    CASE
        WHEN bool_or(protects_now) THEN 'under_lock'
        WHEN bool_or(protected_once) THEN 'after_unlock'
        ELSE 'never_locked'
    END AS finding
FROM deletes LEFT JOIN locks USING (line_id)
GROUP BY ALL
