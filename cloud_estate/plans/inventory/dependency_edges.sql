-- What each current resource directly needs.
-- uses: current_inventory
SELECT DISTINCT *
FROM (SELECT deployment_id, resource_key, unnest(depends_on) AS needed FROM current_inventory)
WHERE needed IS NOT NULL
