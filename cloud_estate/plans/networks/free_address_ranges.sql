-- uses: network_spaces, usable_subnets
WITH cuts AS (
    SELECT network_id, unnest([first_ip, last_ip + 1]) AS cut FROM network_spaces
    UNION SELECT network_id, unnest([first_ip, last_ip + 1]) FROM usable_subnets
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY network_id ORDER BY cut) AS next_cut FROM cuts
), free AS (
    SELECT *, next_cut - sum(next_cut - cut) OVER (PARTITION BY network_id ORDER BY cut) AS run
    FROM pieces p
    WHERE EXISTS (
        FROM network_spaces WHERE network_id = p.network_id AND cut BETWEEN first_ip AND last_ip
    ) AND NOT EXISTS (
        FROM usable_subnets WHERE network_id = p.network_id AND cut BETWEEN first_ip AND last_ip
    )
)
SELECT network_id, min(cut) AS first_ip, max(next_cut) - 1 AS last_ip,
    max(next_cut) - min(cut) AS address_count
FROM free
GROUP BY network_id, run
