-- uses: judged_flows
SELECT date_trunc('hour', ts) AS window_start, rule_set, verdict, count(*) AS flow_count
FROM judged_flows
GROUP BY ALL
