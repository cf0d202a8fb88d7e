-- uses: current_inventory, audit_names, audit_settings
WITH faults AS (
    SELECT r.environment, resource_type, n.status = 'mismatch' AS misnamed,
        EXISTS (
            FROM audit_settings
            WHERE deployment_id = r.deployment_id AND resource_key = r.resource_key
                AND status <> 'pass'
        ) AS misconfigured,
        resource_type = 'adf' AND coalesce(len([
            k FOR k IN map_keys(d.tags)
            IF d.tags[k] IS NOT NULL AND d.tags[k] IS DISTINCT FROM r.tags[k]
        ]), 0) > 0 AS undertagged
    FROM current_inventory r
    JOIN audit_names n USING (deployment_id, resource_key)
    LEFT JOIN deployments d USING (deployment_id)
)
SELECT CASE grouping(environment, resource_type)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'environment' ELSE 'total'
    END AS level,
    environment, resource_type, count(*) AS resource_count,
    count(*) FILTER (misnamed) AS misnamed_count,
    count(*) FILTER (misconfigured) AS misconfigured_count,
    count(*) FILTER (undertagged) AS undertagged_count,
    count(*) FILTER (NOT (misnamed OR misconfigured OR undertagged)) / count(*) AS clean_share
FROM faults
GROUP BY ROLLUP (environment, resource_type)
HAVING count(*) > 0
