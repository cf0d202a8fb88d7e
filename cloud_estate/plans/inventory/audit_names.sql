-- uses: current_inventory, filled_templates
SELECT deployment_id, resource_key, name, filled AS expected_name,
    CASE WHEN filled IS NULL THEN 'no_template' WHEN name = filled THEN 'ok' ELSE 'mismatch' END
        AS status
FROM current_inventory
LEFT JOIN (FROM filled_templates JOIN resource_catalog ON template = name_template)
    USING (deployment_id, resource_key)
