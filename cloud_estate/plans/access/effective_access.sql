-- uses: current_inventory, scope_reach
SELECT deployment_id, resource_key, role, count(DISTINCT object_id) AS holder_count,
    count(DISTINCT object_id) FILTER (g.scope = reached) AS direct_count
FROM current_inventory r
LEFT JOIN (FROM role_grants JOIN scope_reach USING (scope) WHERE role IS NOT NULL) g
    ON reached = r.scope
GROUP BY ALL
