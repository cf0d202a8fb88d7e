-- uses: resolve_networks, validate_deployments, allocate_subnets
WITH judged AS (
    SELECT deployment_id, network_id, wanted_name,
        [quarters[list_position(subnet_names, entry)] FOR entry IN subnet_names] AS prefixes,
        CASE
            WHEN deployment_id IN (SELECT deployment_id FROM validate_deployments)
                THEN 'invalid_input'
            WHEN network_id IS NULL THEN 'no_network'
            WHEN quarters IS NULL THEN 'bad_block'
            WHEN least(list_count(subnet_names), list_count(prefixes)) < len(subnet_names)
                THEN 'bad_subnet_names'
            ELSE 'ok'
        END AS status
    FROM deployments
    JOIN resolve_networks USING (deployment_id)
    LEFT JOIN (
        SELECT network_id, list(cidr ORDER BY slot) AS quarters
        FROM allocate_subnets WHERE error IS NULL GROUP BY ALL
    ) USING (network_id)
)
SELECT deployment_id, status, if(status = 'invalid_input', NULL, network_id) AS network_id,
    if(status IN ('invalid_input', 'no_network'), NULL, wanted_name) AS network_name,
    if(status = 'ok', coalesce(array_to_string(prefixes, ','), ''), NULL) AS address_prefixes
FROM judged
