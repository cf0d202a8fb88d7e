-- uses: each_resource
WITH points AS (
    SELECT deployment_id, max(snapshot_id) AS highest,
        max(snapshot_id) FILTER (finished <= TIMESTAMP '2025-03-15') AS restored_from
    FROM (SELECT deployment_id, snapshot_id, max(taken_at) AS finished FROM each_resource GROUP BY ALL)
    WHERE deployment_id IN (SELECT deployment_id FROM deployments WHERE environment = 'prod')
    GROUP BY ALL HAVING restored_from < highest
), former AS (FROM each_resource JOIN points USING (deployment_id) WHERE snapshot_id = highest),
restored AS (FROM each_resource JOIN points USING (deployment_id) WHERE snapshot_id = restored_from)
SELECT deployment_id, resource_key, highest + 1 AS snapshot_id, restored_from,
    CASE
        WHEN f.snapshot_id IS NULL THEN 'revived'
        WHEN r.snapshot_id IS NULL THEN 'dropped'
        WHEN [f.resource_type, f.name, f.resource_group, f.location, f.tags_text, f.properties_text]
            IS DISTINCT FROM
            [r.resource_type, r.name, r.resource_group, r.location, r.tags_text, r.properties_text]
            THEN 'reverted'
        ELSE 'kept'
    END AS action,
    r.name, r.resource_group, r.tags_text, r.properties_text
FROM former f FULL JOIN restored r USING (deployment_id, resource_key, highest, restored_from)
