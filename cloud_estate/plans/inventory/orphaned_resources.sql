-- uses: current_inventory, dependency_edges
SELECT deployment_id, resource_key, 'unknown_deployment' AS finding, '' AS detail
FROM current_inventory ANTI JOIN deployments USING (deployment_id)
UNION
SELECT deployment_id, resource_key, 'missing_group', resource_group
FROM current_inventory r
WHERE resource_type NOT IN ('rg', 'subnet') AND resource_group IS NOT NULL AND NOT EXISTS (
    FROM current_inventory
    WHERE resource_type = 'rg' AND name = r.resource_group AND subscription_id = r.subscription_id
)
UNION
SELECT deployment_id, resource_key, 'dangling_dependency', needed
FROM dependency_edges e
WHERE needed <> 'vnet' AND NOT EXISTS (
    FROM current_inventory WHERE deployment_id = e.deployment_id AND resource_key = e.needed
)
