-- The sizes from which the quantiles are estimated.
-- uses: each_flow
SELECT network_id, direction, list(byte_count ORDER BY byte_count) AS sizes
FROM each_flow
WHERE network_id IS NOT NULL AND byte_count IS NOT NULL AND direction IN ('Inbound', 'Outbound')
GROUP BY ALL
