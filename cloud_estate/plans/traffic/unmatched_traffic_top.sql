-- uses: judged_flows
WITH kinds AS (
    SELECT rule_set, direction, protocol, src_tag, dst_tag, dst_port, count(*) AS flow_count,
        count(DISTINCT network_id) AS network_count
    FROM judged_flows WHERE verdict = 'Unmatched' AND rule_set IS NOT NULL GROUP BY ALL
)
SELECT rule_set,
    CAST(row_number() OVER (
        PARTITION BY rule_set
        ORDER BY flow_count DESC, direction, protocol, src_tag, dst_tag, dst_port
    ) AS INTEGER) AS rank,
    * EXCLUDE (rule_set)
FROM kinds
QUALIFY rank <= 5
