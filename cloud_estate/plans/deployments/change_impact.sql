-- uses: deploy_plan, dependency_closure
SELECT p.deployment_id, p.resource_key, action, count(hops) AS dependent_count,
    coalesce(string_agg(c.resource_key, ',' ORDER BY c.resource_key), '') AS dependents,
    coalesce(max(hops), 0) AS max_hops
FROM deploy_plan p
LEFT JOIN (FROM dependency_closure WHERE resource_key <> ancestor) c
    ON c.deployment_id = p.deployment_id AND c.ancestor = p.resource_key
WHERE action IN ('update', 'delete')
GROUP BY ALL
