-- uses: deploy_outputs, allocate_subnets, usable_subnets
SELECT deployment_id, network_id, p.subnet_name, p.cidr, count(*) AS obstacle_count,
    count(*) FILTER (NOT managed) AS hand_made_count, min(s.subnet_name) AS first_obstacle
FROM deploy_outputs
JOIN allocate_subnets p USING (network_id)
JOIN usable_subnets s USING (network_id)
WHERE status = 'ok' AND s.subnet_name <> p.subnet_name
    AND greatest(s.first_ip, p.first_ip) <= least(s.last_ip, p.last_ip)
GROUP BY ALL
