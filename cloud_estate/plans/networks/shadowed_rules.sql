-- uses: rule_intervals
SELECT rule_set, b.rule_name, b.port_spec, a.rule_name AS shadowed_by,
    if(a.access = b.access, 'redundant', 'contradicted') AS effect
FROM rule_intervals a JOIN rule_intervals b USING (rule_set, direction)
WHERE (a.priority, a.rule_name) < (b.priority, b.rule_name)
    AND b.src_prefix IS NOT NULL AND b.dst_prefix IS NOT NULL
    AND a.protocol IN ('*', b.protocol)
    AND a.src_prefix IN ('*', b.src_prefix) AND a.dst_prefix IN ('*', b.dst_prefix)
    AND a.src_first <= b.src_first AND b.src_last <= a.src_last
    AND a.dst_first <= b.dst_first AND b.dst_last <= a.dst_last
QUALIFY row_number() OVER (
    PARTITION BY rule_set, b.rule_name, b.port_spec ORDER BY a.priority, a.rule_name
) = 1
