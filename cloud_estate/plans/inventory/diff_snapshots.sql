-- uses: numbered_resources
WITH older AS (FROM numbered_resources WHERE place = last_place - 1),
newer AS (FROM numbered_resources WHERE place = last_place),
compared AS (
    SELECT deployment_id, resource_key, o.place IS NULL AS added, n.place IS NULL AS removed,
        list_sort(list_distinct([
            if(o.resource_type IS DISTINCT FROM n.resource_type, 'resource_type', NULL),
            if(o.name IS DISTINCT FROM n.name, 'name', NULL),
            if(o.resource_group IS DISTINCT FROM n.resource_group, 'resource_group', NULL),
            if(o.location IS DISTINCT FROM n.location, 'location', NULL)
        ] || [
            'tags.' || k FOR k IN list_concat([], map_keys(o.tags), map_keys(n.tags))
            IF o.tags[k] IS DISTINCT FROM n.tags[k]
        ] || [
            'properties.' || k
            FOR k IN list_concat([], map_keys(o.properties), map_keys(n.properties))
            IF o.properties[k] IS DISTINCT FROM n.properties[k]
        ])) AS fields
    FROM older o FULL JOIN newer n USING (deployment_id, resource_key)
)
SELECT deployment_id, resource_key,
    (SELECT max(snapshot_id) FROM older WHERE deployment_id = c.deployment_id) AS old_snapshot_id,
    (SELECT max(snapshot_id) FROM newer WHERE deployment_id = c.deployment_id) AS new_snapshot_id,
    CASE
        WHEN added THEN 'added' WHEN removed THEN 'removed'
        WHEN len(fields) > 0 THEN 'changed' ELSE 'same'
    END AS status,
    if(status = 'changed', array_to_string(fields, ','), '') AS changed_fields
FROM compared c
