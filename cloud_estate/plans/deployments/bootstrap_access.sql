-- uses: bootstrap_backend, each_request, allowlist_events, current_inventory
WITH done AS (
    SELECT run_id, ts AT TIME ZONE 'UTC' AS ts, account, caller_ip AS ip, ip_allowlisted, account_created
    FROM backend_runs JOIN bootstrap_backend USING (run_id)
), calls AS (
    SELECT 'request' AS source, request_id AS call_id, ts, account, ip, service_tag FROM each_request
    UNION ALL
    SELECT 'run', run_id, ts + INTERVAL 5 SECOND, account, ip, NULL FROM done WHERE ip_allowlisted
), log AS (
    SELECT account, ip, ts, false AS by_run, seq, action FROM allowlist_events
    UNION ALL
    SELECT account, ip, ts, true, run_id, 'add' FROM done WHERE ip_allowlisted
), latest AS (
    SELECT source, call_id, last(action ORDER BY e.ts, by_run, seq) AS action_after,
        last(action ORDER BY e.ts, seq) FILTER (NOT by_run) AS action_before
    FROM calls c JOIN log e USING (account, ip)
    WHERE e.ts <= c.ts
    GROUP BY ALL
), accounts AS (
    SELECT name,
        properties[if(resource_type = 'kv', 'network_acls.default_action', 'default-action')]
            AS default_action,
        properties[if(resource_type = 'kv', 'network_acls.bypass', 'bypass')] AS bypass
    FROM current_inventory
    WHERE resource_type IN ('storage', 'kv')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY deployment_id, resource_key) = 1
), created AS (SELECT account, min(ts) AS created_at FROM done WHERE account_created GROUP BY ALL)
SELECT source, call_id, account, ip,
    CASE
        WHEN name IS NULL THEN 'unknown_account'
        WHEN service_tag = 'AzureServices' AND bypass = 'AzureServices' THEN 'bypass'
        WHEN action_before = 'add' THEN 'allowlisted'
        WHEN default_action = 'Allow' THEN 'default_allow'
        ELSE 'default_deny'
    END AS reason_before,
    CASE
        WHEN name IS NULL AND (ts >= created_at) IS NOT TRUE THEN 'unknown_account'
        WHEN service_tag = 'AzureServices' AND (name IS NULL OR bypass = 'AzureServices') THEN 'bypass'
        WHEN action_after = 'add' THEN 'allowlisted'
        WHEN default_action = 'Allow' THEN 'default_allow'
        ELSE 'default_deny'
    END AS reason_after,
    reason_after IN ('bypass', 'allowlisted', 'default_allow') AS allowed
FROM calls
LEFT JOIN created USING (account)
LEFT JOIN accounts ON name = account
LEFT JOIN latest USING (source, call_id)
