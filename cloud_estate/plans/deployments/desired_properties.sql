-- One row per deployment, catalog resource and property that it should have.
-- uses: filled_templates
SELECT deployment_id, resource_key, entry.key AS property, entry.value AS wanted
FROM deployments, resource_catalog, unnest(map_entries(settings)) entries(entry)
WHERE entry.value IS NOT NULL AND NOT map_contains(property_templates, entry.key)
UNION ALL
SELECT deployment_id, resource_key, entry.key, filled
FROM (SELECT resource_key, unnest(map_entries(property_templates)) AS entry FROM resource_catalog)
JOIN filled_templates ON template = entry.value
