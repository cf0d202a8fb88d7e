-- uses: expand_resources, current_inventory, planned_properties, deploy_outputs, filled_inputs
WITH held AS (
    SELECT * FROM current_inventory
    WHERE resource_key NOT IN (SELECT resource_key FROM resource_catalog WHERE stage = 'backend')
), differences AS (
    SELECT deployment_id, resource_key, unnest([
        if(w.name IS DISTINCT FROM h.name, 'name', NULL),
        if(w.resource_group IS DISTINCT FROM h.resource_group, 'resource_group', NULL),
        if(w.location IS DISTINCT FROM h.location, 'location', NULL),
        if(w.tags_text <> h.tags_text, 'tags', NULL)
    ]) AS field
    FROM expand_resources w JOIN held h USING (deployment_id, resource_key)
    UNION ALL
    SELECT deployment_id, resource_key, 'properties.' || property
    FROM planned_properties JOIN held USING (deployment_id, resource_key)
    WHERE properties[property] IS DISTINCT FROM wanted
), changes AS (
    SELECT deployment_id, resource_key, string_agg(field, ',' ORDER BY field) AS fields
    FROM differences GROUP BY ALL
)
SELECT deployment_id, resource_key, d.environment, coalesce(w.name, h.name) AS name,
    CASE
        WHEN h.snapshot_id IS NULL THEN 'create'
        WHEN w.name IS NULL THEN 'delete'
        WHEN fields IS NULL THEN 'none'
        ELSE 'update'
    END AS action,
    coalesce(fields, '') AS changed_fields
FROM expand_resources w
FULL JOIN held h USING (deployment_id, resource_key)
LEFT JOIN changes USING (deployment_id, resource_key)
JOIN filled_inputs d USING (deployment_id)
WHERE deployment_id IN (SELECT deployment_id FROM deploy_outputs WHERE status = 'ok')
