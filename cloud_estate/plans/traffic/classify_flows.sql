-- uses: judged_flows
SELECT flow_id, subnet_name, rule_set, rule_name, verdict FROM judged_flows
