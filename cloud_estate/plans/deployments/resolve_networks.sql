-- uses: filled_inputs
SELECT deployment_id, stem || '-vwan-spoke' AS wanted_name,
    count(network_id) OVER (PARTITION BY deployment_id) AS match_count, network_id,
    if(network_id IS NULL, NULL, coalesce(array_to_string(n.address_space, ','), ''))
        AS address_space,
    if(network_id IS NULL, 'not_found', NULL) AS error
FROM (SELECT deployment_id, license_plate || '-' || environment AS stem FROM filled_inputs)
LEFT JOIN networks n ON name = stem || '-vwan-spoke' AND resource_group = stem || '-networking'
QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY network_id) = 1
