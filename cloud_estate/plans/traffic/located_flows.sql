-- uses: each_flow, address_homes
SELECT f.*, position, subnet_name, rule_set
FROM each_flow f LEFT JOIN address_homes h ON h.network_id = f.network_id AND address = local_ip
