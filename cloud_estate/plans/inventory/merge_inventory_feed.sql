-- uses: current_inventory, deciding_lines
SELECT deployment_id, resource_key, if(snapshot_id IS NULL, 'inserted', 'updated') AS origin,
    line_id, l.resource_type, l.name, l.resource_group, l.location, l.tags_text, l.properties_text
FROM deciding_lines l LEFT JOIN current_inventory USING (deployment_id, resource_key)
WHERE op = 'upsert'
UNION ALL
SELECT deployment_id, resource_key, 'kept', NULL, resource_type, name, resource_group, location,
    tags_text, properties_text
FROM current_inventory ANTI JOIN deciding_lines USING (deployment_id, resource_key)
