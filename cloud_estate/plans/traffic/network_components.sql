WITH RECURSIVE seen AS (
    SELECT network_id, peer_network_id FROM flows
    WHERE network_id <> peer_network_id AND network_id IN (SELECT network_id FROM networks)
        AND peer_network_id IN (SELECT network_id FROM networks)
), links(here, there) AS (
    FROM seen UNION SELECT peer_network_id, network_id FROM seen
), reach(network_id, member) AS (
    SELECT network_id, network_id FROM networks
    UNION
    SELECT network_id, there FROM reach JOIN links ON here = member
)
SELECT network_id, min(member) AS component_id, count(*) AS component_size,
    (SELECT count(*) FROM links WHERE here = network_id) AS neighbour_count
FROM reach
GROUP BY network_id
