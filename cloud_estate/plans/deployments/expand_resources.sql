-- uses: filled_inputs, filled_templates, desired_properties, validate_deployments
SELECT d.deployment_id, c.resource_key, resource_type, n.filled AS name, g.filled AS resource_group,
    subscription_id, environment, location,
    if(resource_type = 'adf', d.tags_text, '') AS tags_text,
    coalesce((
        SELECT string_agg(property || '=' || wanted, ';' ORDER BY property)
        FROM desired_properties p
        WHERE p.deployment_id = d.deployment_id AND p.resource_key = c.resource_key
    ), '') AS properties_text
FROM filled_inputs d
JOIN filled_templates n ON n.deployment_id = d.deployment_id
JOIN resource_catalog c ON c.name_template = n.template AND c.stage = 'platform'
JOIN filled_templates g ON g.deployment_id = d.deployment_id AND g.template = c.group_template
WHERE d.deployment_id NOT IN (SELECT deployment_id FROM validate_deployments)
