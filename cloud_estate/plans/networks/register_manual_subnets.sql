-- uses: allocate_subnets, usable_subnets
WITH manual AS (
    SELECT * FROM usable_subnets WHERE NOT managed
    QUALIFY position = max(position) OVER (PARTITION BY network_id, subnet_name)
)
SELECT network_id, subnet_name,
    CASE WHEN tidy IS NULL THEN 'planned' WHEN slot IS NULL THEN 'added' ELSE 'replaced' END
        AS origin,
    coalesce(tidy, p.cidr) AS cidr, coalesce(m.first_ip, p.first_ip) AS first_ip,
    coalesce(m.last_ip, p.last_ip) AS last_ip, if(tidy IS NULL, p.rule_set, m.rule_set) AS rule_set
FROM (FROM allocate_subnets WHERE error IS NULL) p
FULL JOIN manual m USING (network_id, subnet_name)
