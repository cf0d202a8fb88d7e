-- uses: judged_flows, internet_exposure
WITH RECURSIVE links AS (
    SELECT DISTINCT if(direction = 'Outbound', network_id, peer_network_id) AS here,
        if(direction = 'Outbound', peer_network_id, network_id) AS there
    FROM judged_flows
    WHERE verdict = 'Allow' AND direction IN ('Inbound', 'Outbound')
        AND network_id <> peer_network_id AND peer_network_id IN (SELECT network_id FROM networks)
), reach(network_id, hops, entry_network_id) USING KEY (network_id) AS (
    SELECT DISTINCT network_id, 0, network_id FROM internet_exposure WHERE admin_port
    UNION ALL
    SELECT there, hops + 1, min(entry_network_id)
    FROM reach JOIN links ON here = network_id
    WHERE there NOT IN (SELECT network_id FROM recurring.reach)
    GROUP BY ALL
)
SELECT * FROM reach
