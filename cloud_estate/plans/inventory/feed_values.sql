-- The strings, numbers and booleans under each line's tags and properties, by dotted path.
-- uses: feed_lines
WITH RECURSIVE members AS (
    SELECT line_id, part, CAST(NULL AS VARCHAR) AS path, json_extract(document, part) AS value
    FROM feed_lines, (VALUES ('tags'), ('properties')) parts(part)
    UNION ALL
    SELECT line_id, part, concat_ws('.', path, entry.key), entry.value
    FROM (
        SELECT *, unnest(map_entries(CAST(value AS MAP(VARCHAR, JSON)))) AS entry
        FROM members WHERE json_type(value) = 'OBJECT'
    )
)
SELECT line_id, part, path, value ->> '$' AS value
FROM members
WHERE path IS NOT NULL AND json_type(value) NOT IN ('OBJECT', 'ARRAY', 'NULL')
