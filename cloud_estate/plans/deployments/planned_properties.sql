-- The properties that a plan asks for: the desired ones, and each subnet's block.
-- uses: desired_properties, expand_resources, deploy_outputs, allocate_subnets
SELECT * FROM desired_properties SEMI JOIN expand_resources USING (deployment_id, resource_key)
UNION ALL
SELECT deployment_id, resource_key, 'address_prefix', cidr
FROM deploy_outputs
JOIN allocate_subnets USING (network_id)
JOIN resource_catalog ON subnet_slot = slot
