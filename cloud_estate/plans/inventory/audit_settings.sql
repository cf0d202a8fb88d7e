-- uses: current_inventory, setting_checks
SELECT deployment_id, resource_key, property, expected, resource_type,
    properties[property] AS actual,
    CASE WHEN actual IS NULL THEN 'missing' WHEN actual = expected THEN 'pass' ELSE 'fail' END
        AS status
FROM current_inventory JOIN setting_checks USING (resource_type)
