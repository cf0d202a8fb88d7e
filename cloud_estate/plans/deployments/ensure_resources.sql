-- uses: current_inventory, expand_resources
SELECT deployment_id, resource_key, 'existing' AS action, resource_type, name, resource_group,
    location
FROM current_inventory
UNION ALL
SELECT deployment_id, resource_key, 'create', resource_type, name, resource_group, location
FROM expand_resources ANTI JOIN current_inventory USING (deployment_id, resource_key)
