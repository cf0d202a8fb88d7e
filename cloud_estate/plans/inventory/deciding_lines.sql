-- Each resource's latest feed line without an error.
-- uses: scan_inventory, feed_lines
SELECT s.*
FROM scan_inventory s JOIN feed_lines USING (line_id)
WHERE s.error IS NULL
QUALIFY row_number() OVER (
    PARTITION BY s.deployment_id, resource_key ORDER BY ts DESC, line_id DESC
) = 1
