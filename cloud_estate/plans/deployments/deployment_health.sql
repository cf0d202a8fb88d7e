-- uses: deploy_outputs, deploy_plan, audit_settings, protected_resources, current_inventory
-- uses: internet_exposure, judged_flows
SELECT deployment_id, status, network_id,
    if(status = 'ok', (
        SELECT count(*) FROM deploy_plan WHERE deployment_id = o.deployment_id AND action <> 'none'
    ), NULL) AS pending_changes,
    (
        SELECT count(*) FROM audit_settings a
        WHERE deployment_id = o.deployment_id AND a.status <> 'pass'
    ) AS failed_checks,
    if(network_id IS NULL, NULL, (
        SELECT count(DISTINCT position) FROM internet_exposure
        WHERE network_id = o.network_id AND admin_port
    )) AS exposed_subnets,
    if(network_id IS NULL, NULL, (
        SELECT count(*) FROM judged_flows WHERE network_id = o.network_id AND verdict = 'Deny'
    )) AS denied_flows,
    (
        SELECT bool_and(protected)
        FROM protected_resources JOIN current_inventory USING (deployment_id, resource_key)
        WHERE deployment_id = o.deployment_id AND resource_type = 'subnet'
    ) AS subnets_locked
FROM deploy_outputs o
