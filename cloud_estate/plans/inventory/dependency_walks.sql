-- Every length of walk between two resources, up to as many steps as the deployment has edges.
-- uses: dependency_edges
WITH RECURSIVE walks AS (
    SELECT deployment_id, resource_key, needed AS ancestor, 1 AS hops,
        count(*) OVER (PARTITION BY deployment_id) AS edge_count
    FROM dependency_edges
    UNION
    SELECT w.deployment_id, w.resource_key, needed, hops + 1, edge_count
    FROM walks w
    JOIN dependency_edges e ON e.deployment_id = w.deployment_id AND e.resource_key = w.ancestor
    WHERE hops < edge_count
)
SELECT deployment_id, resource_key, ancestor, hops FROM walks
