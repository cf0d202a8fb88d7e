-- uses: judged_flows
SELECT rule_set, rule_name, verdict, count(*) AS flow_count,
    count(DISTINCT network_id) AS network_count, max(ts) AS last_seen
FROM judged_flows
GROUP BY ALL
UNION ALL
SELECT rule_set, rule_name, access, 0, 0, NULL
FROM traffic_rules ANTI JOIN judged_flows USING (rule_set, rule_name)
