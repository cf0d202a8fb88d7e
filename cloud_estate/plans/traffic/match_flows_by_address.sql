-- uses: located_flows, rule_intervals, network_spaces, addresses
WITH written AS (
    SELECT published_at AT TIME ZONE 'UTC' AS published, tag,
        [TRY_CAST(part AS BIGINT) FOR part IN regexp_split_to_array(cidr, '[./]')] AS n
    FROM service_tags
    WHERE regexp_full_match(cidr, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}/(3[0-2]|[12]?[0-9])')
), ranges AS (
    SELECT published, tag, CAST(1 AS BIGINT) << (32 - n[5]) AS size,
        (((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4]) // size * size AS first_ip
    FROM written WHERE list_max(n) <= 255 AND tag IS NOT NULL
), ends AS (
    SELECT flow_id, network_id, peer_network_id, is_source, number, (
        SELECT max(published_at AT TIME ZONE 'UTC') FROM service_tags
        WHERE published_at AT TIME ZONE 'UTC' <= ts
    ) AS published
    FROM located_flows, (VALUES (true), (false)) sides(is_source), addresses
    WHERE direction IN ('Inbound', 'Outbound')
        AND address = if(is_source = (direction = 'Inbound'), remote_ip, local_ip)
), found AS (
    SELECT flow_id, is_source, tag FROM ends JOIN ranges USING (published)
    WHERE number >= first_ip AND number < first_ip + size
    UNION
    SELECT flow_id, is_source, 'VirtualNetwork'
    FROM (SELECT *, unnest([network_id, peer_network_id]) AS own FROM ends)
    JOIN network_spaces s ON s.network_id = own AND number BETWEEN first_ip AND last_ip
), tags AS (
    SELECT flow_id, list_sort(list(coalesce(tag, 'Internet')) FILTER (is_source)) AS sources,
        list_sort(list(coalesce(tag, 'Internet')) FILTER (NOT is_source)) AS targets
    FROM ends LEFT JOIN found USING (flow_id, is_source) GROUP BY ALL
), winners AS (
    SELECT flow_id, rule_name, access
    FROM located_flows f LEFT JOIN tags USING (flow_id) JOIN rule_intervals r USING (rule_set, direction)
    WHERE r.protocol IN ('*', f.protocol)
        AND (src_prefix = '*' OR list_contains(sources, src_prefix))
        AND (dst_prefix = '*' OR list_contains(targets, dst_prefix))
        AND coalesce(src_port BETWEEN src_first AND src_last, src_last - src_first = 65535)
        AND coalesce(dst_port BETWEEN dst_first AND dst_last, dst_last - dst_first = 65535)
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY priority, rule_name) = 1
)
SELECT flow_id, coalesce(array_to_string(sources, ','), '') AS src_tags,
    coalesce(array_to_string(targets, ','), '') AS dst_tags, rule_name,
    if(position IS NULL, 'NoSubnet', coalesce(access, 'Unmatched')) AS verdict
FROM located_flows LEFT JOIN tags USING (flow_id) LEFT JOIN winners USING (flow_id)
