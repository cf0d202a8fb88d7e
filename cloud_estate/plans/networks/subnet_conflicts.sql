-- uses: subnet_entries, usable_subnets, network_spaces
SELECT network_id, 'overlap' AS kind, a.position, b.position AS other_position, a.subnet_name,
    b.subnet_name AS other_name,
    least(a.last_ip, b.last_ip) - greatest(a.first_ip, b.first_ip) + 1 AS shared_addresses
FROM usable_subnets a JOIN usable_subnets b USING (network_id)
WHERE a.position < b.position AND shared_addresses > 0
UNION ALL
SELECT network_id, if(usable, 'outside', 'unusable'), position, NULL, subnet_name, NULL, NULL
FROM subnet_entries s
WHERE NOT usable OR NOT EXISTS (
    FROM network_spaces
    WHERE network_id = s.network_id AND first_ip <= s.first_ip AND s.last_ip <= last_ip
)
