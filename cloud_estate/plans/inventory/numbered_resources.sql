-- Every resource with the place of its snapshot among those of its deployment.
-- uses: each_resource
SELECT *, dense_rank() OVER (PARTITION BY deployment_id ORDER BY snapshot_id) AS place,
    count(DISTINCT snapshot_id) OVER (PARTITION BY deployment_id) AS last_place
FROM each_resource
