-- uses: current_inventory
WITH projects AS (
    SELECT license_plate, min(deployment_id) FILTER (environment = 'test') AS test_id,
        min(deployment_id) FILTER (environment = 'prod') AS prod_id
    FROM deployments SEMI JOIN resources USING (deployment_id)
    WHERE license_plate IS NOT NULL
    GROUP BY license_plate
    HAVING test_id IS NOT NULL AND prod_id IS NOT NULL
), compared AS (
    SELECT license_plate, resource_key, t.test_id, p.prod_id,
        [k FOR k IN map_keys(settings) IF t.properties[k] IS DISTINCT FROM p.properties[k]]
            AS differing
    FROM (FROM projects JOIN current_inventory ON deployment_id = test_id) t
    FULL JOIN (FROM projects JOIN current_inventory ON deployment_id = prod_id) p
        USING (license_plate, resource_key)
    LEFT JOIN resource_catalog USING (resource_key)
)
SELECT license_plate, resource_key,
    CASE
        WHEN prod_id IS NULL THEN 'only_test' WHEN test_id IS NULL THEN 'only_prod'
        WHEN len(differing) > 0 THEN 'differs' ELSE 'same'
    END AS status,
    if(status = 'differs', array_to_string(list_sort(differing), ','), '') AS differing_settings
FROM compared
