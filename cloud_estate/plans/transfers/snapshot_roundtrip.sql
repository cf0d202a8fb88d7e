-- uses: each_resource
SELECT environment, snapshot_id, deployment_id, resource_key, taken_at, resource_type, name,
    resource_group, tags_text, properties_text
FROM each_resource
WHERE environment IN ('dev', 'test', 'prod')
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY environment)
