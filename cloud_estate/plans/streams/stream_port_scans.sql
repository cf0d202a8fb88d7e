-- uses: each_flow
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(earlier) AS window_start, network_id,
    remote_ip, count(DISTINCT dst_port) AS port_count, count(*) AS flow_count
FROM each_flow, unnest([0, 5]) windows(earlier)
WHERE direction = 'Inbound' AND network_id IS NOT NULL AND remote_ip IS NOT NULL
    AND dst_port IS NOT NULL
GROUP BY ALL
HAVING port_count >= 20
