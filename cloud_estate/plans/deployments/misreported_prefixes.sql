-- uses: deploy_outputs, allocate_subnets
WITH reported AS (
    SELECT DISTINCT deployment_id, network_id, unnest(subnet_names) AS subnet_name,
        unnest(string_split(address_prefixes, ',')) AS reported_prefix
    FROM deployments JOIN deploy_outputs USING (deployment_id)
    WHERE address_prefixes <> ''
)
SELECT deployment_id, subnet_name, reported_prefix, cidr AS deployed_prefix,
    if(cidr IS NULL, 'not_deployed', 'wrong_block') AS finding
FROM reported LEFT JOIN allocate_subnets USING (network_id, subnet_name)
WHERE reported_prefix IS DISTINCT FROM cidr
