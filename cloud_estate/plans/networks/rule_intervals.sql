-- The readable port intervals, with the rest of their rule.
-- uses: normalize_rules
SELECT * FROM normalize_rules JOIN traffic_rules USING (rule_set, rule_name, priority)
WHERE error IS NULL
