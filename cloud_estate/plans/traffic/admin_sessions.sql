-- uses: located_flows
WITH admin AS (
    SELECT *, (network_id, local_ip, remote_ip, dst_port) AS link,
        ts > lag(ts) OVER (PARTITION BY link ORDER BY ts) + INTERVAL 30 MINUTE AS after_break
    FROM located_flows
    WHERE direction = 'Outbound' AND protocol = 'Tcp' AND dst_port IN (22, 3389)
        AND remote_ip IS NOT NULL AND subnet_name = 'AzureBastionSubnet'
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY link ORDER BY ts) AS breaks
    FROM admin
)
SELECT network_id, local_ip, remote_ip, dst_port, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS flow_count, CAST(sum(coalesce(byte_count, 0)) AS BIGINT) AS byte_total
FROM numbered
GROUP BY network_id, local_ip, remote_ip, dst_port, breaks
