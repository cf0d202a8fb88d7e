-- Every resource of every snapshot once, with its maps as text.
SELECT DISTINCT ON (deployment_id, snapshot_id, resource_key)
    * REPLACE (taken_at AT TIME ZONE 'UTC' AS taken_at),
    coalesce(array_to_string([
        k || '=' || tags[k] FOR k IN list_sort(map_keys(tags))
    ], ';'), '') AS tags_text,
    coalesce(array_to_string([
        k || '=' || properties[k] FOR k IN list_sort(map_keys(properties))
    ], ';'), '') AS properties_text
FROM resources
