-- uses: backend_names, current_inventory
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY layer = 'environment', config_id) AS place
    FROM backend_configs WHERE layer IN ('module', 'environment')
), effective AS (
    SELECT deployment_id, arg_max(resource_group, place) AS resource_group,
        arg_max(account, place) AS account, arg_max(container, place) AS container,
        arg_max(state_key, place) AS state_key, arg_max(directory_auth, place) AS directory_auth
    FROM ranked GROUP BY ALL
), settled AS (
    SELECT *, coalesce(resource_group <> '' AND account <> '' AND container <> ''
        AND state_key <> '', false) AS complete
    FROM backend_names LEFT JOIN effective USING (deployment_id)
)
SELECT deployment_id, resource_group, account, container, state_key, directory_auth,
    concat_ws(',',
        if(account IS DISTINCT FROM coalesce(expected_account, account), 'account', NULL),
        if(container IS DISTINCT FROM coalesce(expected_container, container), 'container', NULL),
        if(directory_auth IS NOT TRUE, 'directory_auth', NULL),
        if(resource_group IS DISTINCT FROM coalesce(expected_group, resource_group),
            'resource_group', NULL),
        if(state_key IS DISTINCT FROM 'terraform.tfstate', 'state_key', NULL)) AS wrong_fields,
    CASE
        WHEN NOT complete THEN 'incomplete'
        WHEN NOT EXISTS (
            FROM current_inventory
            WHERE resource_type = 'storage' AND name = s.account
                AND resource_group = s.resource_group AND subscription_id = s.subscription_id
        ) THEN 'no_account'
        WHEN NOT EXISTS (
            FROM current_inventory
            WHERE resource_type = 'container' AND name = s.container
                AND properties['account'] = s.account
        ) THEN 'no_container'
        ELSE 'found'
    END AS status,
    if(complete, count(*) OVER (PARTITION BY complete, account, container, state_key) - 1, NULL)
        AS shared_with
FROM settled s
