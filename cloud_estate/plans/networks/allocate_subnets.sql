-- uses: blocks
WITH wholes AS (
    SELECT network_id, prefix_length, first_ip AS base, size,
        CASE
            WHEN address_space[1] IS NULL THEN 'no_block'
            WHEN size IS NULL THEN 'bad_block'
            WHEN size < 4 THEN 'too_small'
        END AS error
    FROM networks LEFT JOIN blocks ON written = address_space[1]
), quarters AS (
    SELECT *, base + slot * (size // 4) AS first_ip
    FROM wholes
    LEFT JOIN (
        VALUES (0, 'core'), (1, 'data'), (2, 'security'), (3, 'AzureBastionSubnet')
    ) layout(slot, subnet_name) ON error IS NULL
)
SELECT network_id, slot, subnet_name, subnet_name AS rule_set,
    format('{}.{}.{}.{}/{}', first_ip >> 24, (first_ip >> 16) % 256, (first_ip >> 8) % 256,
        first_ip % 256, prefix_length + 2) AS cidr,
    first_ip, first_ip + size // 4 - 1 AS last_ip, error
FROM quarters
