-- Every valid block that the networks hold, with its bounds.
-- uses: addresses
WITH texts(written) AS (
    SELECT unnest(address_space) FROM networks UNION SELECT unnest(subnets).cidr FROM networks
)
SELECT written, prefix_length, CAST(1 AS BIGINT) << (32 - prefix_length) AS size,
    number - number % size AS first_ip, first_ip + size - 1 AS last_ip,
    format('{}.{}.{}.{}/{}', first_ip >> 24, (first_ip >> 16) % 256, (first_ip >> 8) % 256,
        first_ip % 256, prefix_length) AS tidy
FROM texts
JOIN addresses ON address = split_part(written, '/', 1)
JOIN range(33) lengths(prefix_length) ON written = address || '/' || prefix_length
