-- uses: dependency_walks
SELECT deployment_id, resource_key, ancestor, min(hops) AS hops
FROM dependency_walks
GROUP BY ALL
