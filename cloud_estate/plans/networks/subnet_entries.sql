-- Every entry of every subnet list, with its position and, if it is valid, its block.
-- uses: blocks
SELECT *, subnet_name IS NOT NULL AND size IS NOT NULL AS usable
FROM (
    SELECT network_id, CAST(generate_subscripts(subnets, 1) - 1 AS INTEGER) AS position,
        unnest(subnets, recursive := true)
    FROM networks
)
LEFT JOIN blocks ON written = cidr
