-- The resources of each deployment's highest snapshot.
-- uses: each_resource
SELECT * FROM each_resource
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY deployment_id)
