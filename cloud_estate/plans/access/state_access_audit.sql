-- uses: current_inventory, scope_reach, each_request
WITH accounts AS (
    SELECT name AS account, scope AS reached
    FROM current_inventory
    WHERE resource_type = 'storage' AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY deployment_id, resource_key) = 1
), holders AS (
    SELECT DISTINCT account, object_id, true AS holds
    FROM accounts JOIN scope_reach USING (reached) JOIN role_grants USING (scope)
    WHERE role = 'Storage Blob Data Contributor'
), callers AS (
    SELECT account, object_id, count(*) AS calls, max(ts) AS last_request_at
    FROM accounts JOIN each_request USING (account)
    WHERE object_id IS NOT NULL
    GROUP BY ALL
)
SELECT account, object_id,
    CASE WHEN holds AND calls > 0 THEN 'used' WHEN holds THEN 'unused' ELSE 'no_role' END AS status,
    coalesce(calls, 0) AS request_count, last_request_at
FROM holders FULL JOIN callers USING (account, object_id)
