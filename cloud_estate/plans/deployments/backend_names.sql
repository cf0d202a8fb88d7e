-- The names that each deployment's state backend should have.
-- uses: filled_templates
SELECT deployment_id, subscription_id,
    max(filled) FILTER (resource_key = 'rg.state') AS expected_group,
    max(filled) FILTER (resource_key = 'storage') AS expected_account,
    max(filled) FILTER (resource_key = 'container') AS expected_container
FROM deployments
LEFT JOIN filled_templates USING (deployment_id)
LEFT JOIN resource_catalog ON template = name_template
GROUP BY ALL
