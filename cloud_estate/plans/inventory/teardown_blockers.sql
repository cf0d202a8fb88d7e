-- uses: protected_resources, dependency_closure
WITH holders AS (
    SELECT deployment_id, ancestor, resource_key AS holder, hops
    FROM dependency_closure JOIN protected_resources USING (deployment_id, resource_key)
    WHERE protected
    QUALIFY row_number() OVER (PARTITION BY deployment_id, ancestor ORDER BY hops, holder) = 1
)
SELECT r.deployment_id, resource_key,
    CASE WHEN protected THEN 'locked' WHEN holder IS NULL THEN 'deletable' ELSE 'held' END
        AS status,
    if(protected, NULL, holder) AS blocked_by, if(protected, NULL, h.hops) AS hops
FROM protected_resources r
LEFT JOIN holders h ON h.deployment_id = r.deployment_id AND ancestor = resource_key
