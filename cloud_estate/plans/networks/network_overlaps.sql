-- uses: blocks
WITH primaries AS (
    SELECT network_id, blocks.* FROM networks JOIN blocks ON written = address_space[1]
)
SELECT a.network_id, a.tidy AS cidr, count(*) - 1 AS overlap_count,
    count(*) FILTER (a.tidy = b.tidy) - 1 AS equal_count,
    min(b.network_id) FILTER (a.network_id <> b.network_id) AS first_other_id
FROM primaries a JOIN primaries b ON a.first_ip <= b.last_ip AND b.first_ip <= a.last_ip
GROUP BY ALL
