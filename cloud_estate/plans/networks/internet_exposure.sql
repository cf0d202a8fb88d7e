-- uses: rule_intervals, usable_subnets
WITH applying AS (
    SELECT * FROM rule_intervals
    WHERE direction = 'Inbound' AND protocol IN ('*', 'Tcp') AND src_prefix IN ('*', 'Internet')
        AND dst_prefix IN ('*', 'VirtualNetwork') AND 50000 BETWEEN src_first AND src_last
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY rule_set ORDER BY cut) AS next_cut
    FROM (SELECT DISTINCT rule_set, unnest([dst_first, dst_last + 1]) AS cut FROM applying)
), allowed AS (
    SELECT rule_set, cut, next_cut
    FROM pieces JOIN applying USING (rule_set)
    WHERE cut BETWEEN dst_first AND dst_last
    GROUP BY ALL
    HAVING first(access ORDER BY priority, rule_name) = 'Allow'
), runs AS (
    SELECT rule_set, min(cut) AS first_port, max(next_cut) - 1 AS last_port
    FROM (
        SELECT *, next_cut - sum(next_cut - cut) OVER (PARTITION BY rule_set ORDER BY cut) AS run
        FROM allowed
    )
    GROUP BY rule_set, run
)
SELECT network_id, position, first_port, last_port, subnet_name, rule_set,
    22 BETWEEN first_port AND last_port OR 3389 BETWEEN first_port AND last_port AS admin_port
FROM usable_subnets JOIN runs USING (rule_set)
