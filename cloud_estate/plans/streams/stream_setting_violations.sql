-- uses: deciding_lines, feed_values, setting_checks
SELECT deployment_id, resource_key, property, expected, value AS actual,
    if(value IS NULL, 'missing', 'fail') AS status, l.line_id
FROM deciding_lines l
JOIN setting_checks USING (resource_type)
LEFT JOIN feed_values v ON v.line_id = l.line_id AND part = 'properties' AND path = property
WHERE op = 'upsert' AND value IS DISTINCT FROM expected
