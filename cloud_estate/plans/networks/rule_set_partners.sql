-- Every pair of rule sets with a similarity of at least 0.8, in both directions.
-- uses: rule_contents
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY rule_set) AS size FROM rule_contents)
SELECT a.rule_set, a.size AS tuple_count, b.rule_set AS partner,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b USING (direction, access, protocol, src_first, src_last, dst_first, dst_last)
WHERE a.rule_set <> b.rule_set AND a.src_prefix IS NOT DISTINCT FROM b.src_prefix
    AND a.dst_prefix IS NOT DISTINCT FROM b.dst_prefix
GROUP BY a.rule_set, a.size, b.rule_set, b.size
HAVING similarity >= 0.8
