-- Every flow with its subnet, its rule and its verdict.
-- uses: located_flows, rule_intervals
WITH winners AS (
    SELECT flow_id, rule_name, access
    FROM located_flows f JOIN rule_intervals r USING (rule_set, direction)
    WHERE r.protocol IN ('*', f.protocol)
        AND src_prefix IN ('*', src_tag) AND dst_prefix IN ('*', dst_tag)
        AND coalesce(src_port BETWEEN src_first AND src_last, src_last - src_first = 65535)
        AND coalesce(dst_port BETWEEN dst_first AND dst_last, dst_last - dst_first = 65535)
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY priority, rule_name) = 1
)
SELECT f.*, rule_name, if(position IS NULL, 'NoSubnet', coalesce(access, 'Unmatched')) AS verdict
FROM located_flows f LEFT JOIN winners USING (flow_id)
