-- uses: located_flows
SELECT flow_id, network_id, local_ip, position, subnet_name, rule_set FROM located_flows
