-- uses: subnet_entries, rule_contents
WITH checked AS (
    SELECT rule_set, count(DISTINCT network_id) AS network_count
    FROM subnet_entries WHERE subnet_name = 'AzureBastionSubnet' GROUP BY ALL
), standard AS (
    SELECT checked.rule_set, c.* EXCLUDE (rule_set)
    FROM checked, rule_contents c WHERE c.rule_set = 'AzureBastionSubnet'
)
SELECT *
FROM (
    SELECT *, 'missing' AS drift FROM (FROM standard EXCEPT FROM rule_contents)
    UNION ALL
    SELECT *, 'extra' FROM (FROM rule_contents EXCEPT FROM standard)
)
JOIN checked USING (rule_set)
