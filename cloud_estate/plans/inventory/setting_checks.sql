-- The settings that are expected of each resource type.
SELECT DISTINCT resource_type, entry.key AS property, entry.value AS expected
FROM resource_catalog, unnest(map_entries(settings)) entries(entry)
WHERE entry.value IS NOT NULL
