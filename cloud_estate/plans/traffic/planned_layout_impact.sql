-- uses: judged_flows, allocate_subnets, addresses, rule_intervals
WITH relocated AS (
    SELECT f.* REPLACE (q.rule_set AS rule_set)
    FROM judged_flows f
    JOIN addresses ON address = local_ip
    JOIN allocate_subnets q ON q.network_id = f.network_id AND number BETWEEN first_ip AND last_ip
), winners AS (
    SELECT flow_id, first(access ORDER BY priority, r.rule_name) AS access
    FROM relocated f JOIN rule_intervals r USING (rule_set, direction)
    WHERE r.protocol IN ('*', f.protocol)
        AND src_prefix IN ('*', src_tag) AND dst_prefix IN ('*', dst_tag)
        AND coalesce(src_port BETWEEN src_first AND src_last, src_last - src_first = 65535)
        AND coalesce(dst_port BETWEEN dst_first AND dst_last, dst_last - dst_first = 65535)
    GROUP BY ALL
), both_verdicts AS (
    SELECT network_id, byte_count, verdict AS current_verdict,
        if(flow_id IN (SELECT flow_id FROM relocated), coalesce(access, 'Unmatched'), 'NoSubnet')
            AS planned_verdict
    FROM judged_flows LEFT JOIN winners USING (flow_id)
)
SELECT network_id, current_verdict, planned_verdict, count(*) AS flow_count,
    CAST(sum(coalesce(byte_count, 0)) AS BIGINT) AS byte_total
FROM both_verdicts
WHERE current_verdict <> planned_verdict
GROUP BY ALL
