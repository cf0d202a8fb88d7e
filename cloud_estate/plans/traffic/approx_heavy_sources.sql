-- uses: each_flow
SELECT remote_ip, count(*) AS flow_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_flows
FROM each_flow
WHERE direction = 'Inbound' AND src_tag = 'Internet' AND remote_ip IS NOT NULL
GROUP BY remote_ip
QUALIFY flow_estimate >= 0.005 * total_flows
