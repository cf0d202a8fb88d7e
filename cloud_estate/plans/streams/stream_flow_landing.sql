-- uses: each_flow, addresses
SELECT CAST(ts AS DATE) AS flow_date,
    CASE
        WHEN network_id IS NULL THEN 'no_network'
        WHEN number IS NULL THEN 'bad_address'
        WHEN coalesce(direction, '') NOT IN ('Inbound', 'Outbound') THEN 'bad_direction'
        WHEN least(src_port, dst_port) < 0 OR greatest(src_port, dst_port) > 65535 THEN 'bad_port'
        ELSE 'landed'
    END AS outcome,
    count(*) AS flow_count, CAST(sum(coalesce(byte_count, 0)) AS BIGINT) AS byte_total
FROM each_flow LEFT JOIN addresses ON address = local_ip
GROUP BY ALL
