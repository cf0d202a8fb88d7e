-- uses: located_flows, address_homes
WITH zoned AS (
    SELECT f.*, [
        CASE
            WHEN name IS NULL THEN 'unlocated'
            WHEN name IN ('core', 'data', 'security', 'AzureBastionSubnet') THEN name
            ELSE 'other'
        END
        FOR name IN [f.subnet_name, h.subnet_name]
    ] AS zones
    FROM located_flows f
    LEFT JOIN address_homes h ON h.network_id = peer_network_id AND address = remote_ip
    WHERE f.network_id IS NOT NULL AND peer_network_id IS NOT NULL
        AND direction IN ('Inbound', 'Outbound')
)
SELECT zones[if(direction = 'Outbound', 1, 2)] AS source_zone,
    zones[if(direction = 'Outbound', 2, 1)] AS target_zone,
    network_id <> peer_network_id AS cross_network, count(*) AS flow_count,
    CAST(sum(coalesce(byte_count, 0)) AS BIGINT) AS byte_total,
    count(DISTINCT network_id) AS network_count
FROM zoned
GROUP BY ALL
