-- The subnet of every address at either end of a flow, where it has one.
-- uses: addresses, usable_subnets
WITH ends(network_id, address) AS (
    SELECT network_id, local_ip FROM flows UNION SELECT peer_network_id, remote_ip FROM flows
)
SELECT network_id, address, position, subnet_name, rule_set
FROM ends JOIN addresses USING (address) JOIN usable_subnets USING (network_id)
WHERE number BETWEEN first_ip AND last_ip
QUALIFY row_number() OVER (
    PARTITION BY network_id, address ORDER BY size, subnet_name, position
) = 1
