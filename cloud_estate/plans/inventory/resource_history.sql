-- uses: numbered_resources
WITH runs AS (
    SELECT *, [resource_type, name, resource_group, location, tags_text, properties_text] AS state,
        place - row_number() OVER (PARTITION BY deployment_id, resource_key, state ORDER BY place)
            AS run
    FROM numbered_resources
), versions AS (
    SELECT deployment_id, resource_key, name, state, run, last_place, max(place) AS end_place,
        min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
        arg_min(taken_at, snapshot_id) AS valid_from
    FROM runs GROUP BY ALL
)
SELECT deployment_id, resource_key,
    CAST(row_number() OVER (PARTITION BY deployment_id, resource_key ORDER BY end_place) AS INTEGER)
        AS version,
    first_snapshot_id, last_snapshot_id, valid_from, name,
    CASE
        WHEN end_place = last_place THEN NULL
        WHEN EXISTS (
            FROM numbered_resources
            WHERE deployment_id = v.deployment_id AND resource_key = v.resource_key
                AND place = v.end_place + 1
        ) THEN 'changed'
        ELSE 'removed'
    END AS ended_by
FROM versions v
