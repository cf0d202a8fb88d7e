-- uses: expand_resources, each_resource, planned_properties, deploy_outputs
WITH due AS (
    SELECT deployment_id, snapshot_id
    FROM deploy_outputs o, (SELECT DISTINCT snapshot_id FROM resources) s
    WHERE status = 'ok' AND (snapshot_id = (SELECT min(snapshot_id) FROM resources) OR EXISTS (
        FROM resources WHERE deployment_id = o.deployment_id AND snapshot_id = s.snapshot_id
    ))
), held AS (
    FROM each_resource JOIN due USING (deployment_id, snapshot_id)
    WHERE resource_key NOT IN (SELECT resource_key FROM resource_catalog WHERE stage = 'backend')
), desired AS (
    FROM expand_resources JOIN due USING (deployment_id)
), differences AS (
    SELECT deployment_id, snapshot_id, resource_key, unnest([
        if(w.name IS DISTINCT FROM h.name, 'name', NULL),
        if(w.resource_group IS DISTINCT FROM h.resource_group, 'resource_group', NULL),
        if(w.location IS DISTINCT FROM h.location, 'location', NULL),
        if(w.tags_text <> h.tags_text, 'tags', NULL)
    ]) AS field
    FROM desired w JOIN held h USING (deployment_id, snapshot_id, resource_key)
    UNION ALL
    SELECT deployment_id, snapshot_id, resource_key, 'properties.' || property
    FROM planned_properties JOIN held USING (deployment_id, resource_key)
    WHERE properties[property] IS DISTINCT FROM wanted
), changes AS (
    SELECT deployment_id, snapshot_id, resource_key, string_agg(field, ',' ORDER BY field) AS fields
    FROM differences GROUP BY ALL
)
SELECT snapshot_id AS sweep_id, deployment_id, resource_key,
    CASE WHEN h.taken_at IS NULL THEN 'create' WHEN w.name IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    coalesce(fields, '') AS changed_fields,
    CAST(row_number() OVER (PARTITION BY deployment_id, resource_key ORDER BY snapshot_id) AS INTEGER)
        AS repair_number
FROM desired w
FULL JOIN held h USING (deployment_id, snapshot_id, resource_key)
LEFT JOIN changes USING (deployment_id, snapshot_id, resource_key)
WHERE h.taken_at IS NULL OR w.name IS NULL OR fields IS NOT NULL
