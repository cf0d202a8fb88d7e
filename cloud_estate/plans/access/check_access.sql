-- uses: each_request, allowlist_events, current_inventory
WITH accounts AS (
    SELECT name,
        properties[if(resource_type = 'kv', 'network_acls.default_action', 'default-action')]
            AS default_action,
        properties[if(resource_type = 'kv', 'network_acls.bypass', 'bypass')] AS bypass
    FROM current_inventory
    WHERE resource_type IN ('storage', 'kv')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY deployment_id, resource_key) = 1
), latest AS (
    SELECT request_id, last(action ORDER BY e.ts, seq) AS action
    FROM each_request r JOIN allowlist_events e USING (account, ip)
    WHERE e.ts <= r.ts
    GROUP BY ALL
)
SELECT request_id, account, ip,
    CASE
        WHEN name IS NULL THEN 'unknown_account'
        WHEN service_tag = 'AzureServices' AND bypass = 'AzureServices' THEN 'bypass'
        WHEN action = 'add' THEN 'allowlisted'
        WHEN default_action = 'Allow' THEN 'default_allow'
        ELSE 'default_deny'
    END AS reason,
    reason IN ('bypass', 'allowlisted', 'default_allow') AS allowed
FROM each_request LEFT JOIN accounts ON name = account LEFT JOIN latest USING (request_id)
