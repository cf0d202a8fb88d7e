-- uses: resolve_principals, current_inventory, addresses
WITH runs AS (
    SELECT r.*, object_id,
        if(p.status <> 'not_logged_in' AND NOT coalesce(subscription_id <> ''
            AND resource_group <> '' AND account <> '' AND container <> '', false),
            'bad_input', p.status) AS outcome,
        outcome NOT IN ('not_logged_in', 'bad_input') AS acts,
        '/subscriptions/' || subscription_id || '/resourceGroups/' || resource_group
            || '/providers/Microsoft.Storage/storageAccounts/' || account AS scope,
        row_number() OVER (ORDER BY ts, run_id) AS turn
    FROM backend_runs r JOIN resolve_principals p USING (run_id)
)
SELECT run_id, outcome AS status,
    acts AND turn = min(turn) OVER (PARTITION BY acts, subscription_id, resource_group)
        AND NOT EXISTS (
            FROM current_inventory
            WHERE resource_type = 'rg' AND subscription_id = r.subscription_id
                AND name = r.resource_group
        ) AS group_created,
    acts AND turn = min(turn) OVER (PARTITION BY acts, subscription_id, resource_group, account)
        AND NOT EXISTS (
            FROM current_inventory
            WHERE resource_type = 'storage' AND subscription_id = r.subscription_id
                AND resource_group = r.resource_group AND name = r.account
        ) AS account_created,
    acts AND turn = min(turn) OVER (PARTITION BY acts, account, container)
        AND NOT EXISTS (
            FROM current_inventory
            WHERE resource_type = 'container' AND properties['account'] = r.account
                AND name = r.container
        ) AS container_created,
    acts AND EXISTS (FROM addresses WHERE address = caller_ip) AS ip_allowlisted,
    outcome = 'ok' AND turn = min(turn) OVER (PARTITION BY outcome, object_id, scope)
        AND NOT EXISTS (
            FROM role_grants
            WHERE object_id = r.object_id AND scope = r.scope
                AND contains(role, 'Storage Blob Data Contributor')
        ) AS role_granted
FROM runs r
