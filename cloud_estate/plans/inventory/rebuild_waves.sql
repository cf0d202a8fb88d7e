-- uses: current_inventory, dependency_walks
WITH marked AS (
    SELECT deployment_id, resource_key, EXISTS (
        FROM dependency_walks
        WHERE deployment_id = r.deployment_id AND resource_key = r.resource_key
            AND ancestor = resource_key
    ) AS cyclic
    FROM current_inventory r
), reach AS (
    SELECT w.deployment_id, w.resource_key, bool_or(cyclic) AS blocked, max(hops) AS longest
    FROM dependency_walks w
    JOIN marked m ON m.deployment_id = w.deployment_id AND m.resource_key = w.ancestor
    GROUP BY ALL
)
SELECT deployment_id, resource_key,
    CASE WHEN cyclic THEN 'cyclic' WHEN blocked THEN 'blocked' ELSE 'ok' END AS status,
    if(status = 'ok', coalesce(longest, 0), NULL) AS wave
FROM marked LEFT JOIN reach USING (deployment_id, resource_key)
