-- uses: deploy_plan, current_inventory, expand_resources, planned_properties
WITH merged_properties AS (
    SELECT deployment_id, resource_key,
        string_agg(property || '=' || coalesce(wanted, held), ';' ORDER BY property) AS merged
    FROM planned_properties
    FULL JOIN (
        SELECT deployment_id, resource_key, unnest(map_keys(properties)) AS property,
            unnest(map_values(properties)) AS held
        FROM current_inventory
    ) USING (deployment_id, resource_key, property)
    GROUP BY ALL
), applied AS (
    SELECT deployment_id, resource_key, name, resource_group, location, tags_text, properties_text
    FROM current_inventory
    ANTI JOIN (FROM deploy_plan WHERE action <> 'none') USING (deployment_id, resource_key)
    UNION ALL
    SELECT deployment_id, resource_key, w.name, resource_group, location, tags_text,
        coalesce(merged, '')
    FROM expand_resources w
    JOIN deploy_plan USING (deployment_id, resource_key)
    LEFT JOIN merged_properties USING (deployment_id, resource_key)
    WHERE action <> 'none'
)
SELECT deployment_id, resource_key,
    coalesce((SELECT max(snapshot_id) FROM resources WHERE deployment_id = a.deployment_id), 0)
        + if(deployment_id IN (SELECT deployment_id FROM deploy_plan WHERE action <> 'none'), 1, 0)
        AS snapshot_id,
    name, resource_group, location, tags_text, properties_text
FROM applied a
