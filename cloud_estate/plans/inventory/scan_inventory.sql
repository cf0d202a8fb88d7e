-- uses: feed_lines, feed_values
SELECT line_id, deployment_id, document ->> 'op' AS op,
    document ->> 'resource_key' AS resource_key, document ->> 'resource_type' AS resource_type,
    document ->> 'name' AS name, document ->> 'resource_group' AS resource_group,
    document ->> 'subscription_id' AS subscription_id, document ->> 'environment' AS environment,
    document ->> 'location' AS location,
    if(error IS NULL, coalesce(tags, ''), NULL) AS tags_text,
    if(error IS NULL, coalesce(properties, ''), NULL) AS properties_text, error
FROM feed_lines
LEFT JOIN (
    SELECT line_id,
        string_agg(path || '=' || value, ';' ORDER BY path) FILTER (part = 'tags') AS tags,
        string_agg(path || '=' || value, ';' ORDER BY path) FILTER (part = 'properties')
            AS properties
    FROM feed_values GROUP BY ALL
) USING (line_id)
