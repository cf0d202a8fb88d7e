-- uses: lock_events, current_inventory
WITH locks AS (
    SELECT subscription_id, resource_group, lock_name
    FROM lock_events
    WHERE ts <= TIMESTAMP '2025-03-24'
    GROUP BY ALL
    HAVING last(protects ORDER BY ts, seq)
)
SELECT deployment_id, resource_key, resource_group, count(lock_name) AS lock_count,
    count(lock_name) > 0 AS protected
FROM current_inventory LEFT JOIN locks USING (subscription_id, resource_group)
GROUP BY ALL
