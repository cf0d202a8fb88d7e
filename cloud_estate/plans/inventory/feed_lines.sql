-- Every feed line once, with its error or else its payload as `document`.
WITH parsed AS (
    SELECT DISTINCT line_id, deployment_id, ts AT TIME ZONE 'UTC' AS ts,
        CASE WHEN json_valid(payload) THEN payload END AS body
    FROM inventory_feed
)
SELECT line_id, deployment_id, ts,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(body ->> 'resource_key', '') = '' THEN 'missing_key'
        WHEN coalesce(body ->> 'op', '') NOT IN ('upsert', 'delete') THEN 'bad_op'
    END AS error,
    CASE WHEN error IS NULL THEN body END AS document
FROM parsed
