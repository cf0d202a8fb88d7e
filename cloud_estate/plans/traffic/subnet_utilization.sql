-- uses: usable_subnets, located_flows
SELECT network_id, position, s.subnet_name, size AS address_count, count(flow_id) AS flow_count,
    count(DISTINCT local_ip) AS active_addresses, count(DISTINCT local_ip) / size AS utilization,
    max(ts) AS last_seen
FROM usable_subnets s LEFT JOIN located_flows USING (network_id, position)
GROUP BY network_id, position, s.subnet_name, size
