-- uses: filled_templates, validate_deployments
WITH claims AS (
    SELECT deployment_id, resource_key, resource_type,
        translate(filled, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM filled_templates JOIN resource_catalog ON template = name_template
    WHERE resource_type IN ('adf', 'kv', 'storage')
        AND deployment_id NOT IN (SELECT deployment_id FROM validate_deployments)
)
SELECT *, count(DISTINCT deployment_id) OVER same_name AS claimant_count,
    min(deployment_id) OVER same_name AS first_deployment_id
FROM claims
WINDOW same_name AS (PARTITION BY resource_type, name)
QUALIFY claimant_count > 1
