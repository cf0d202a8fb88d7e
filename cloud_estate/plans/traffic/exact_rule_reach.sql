-- The true numbers behind the estimates of remote addresses.
-- uses: judged_flows
SELECT rule_set, verdict, count(*) AS flow_count, count(DISTINCT remote_ip) AS remote_count
FROM judged_flows
GROUP BY ALL
