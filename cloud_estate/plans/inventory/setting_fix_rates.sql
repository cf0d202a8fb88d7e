-- uses: numbered_resources, setting_checks
WITH results AS (
    SELECT resource_type, property, expected, place, last_place,
        (deployment_id, resource_key, resource_type, property, expected) AS subject,
        properties[property] IS NOT DISTINCT FROM expected AS passes,
        place - row_number() OVER (PARTITION BY subject, passes ORDER BY place) AS run
    FROM numbered_resources JOIN setting_checks USING (resource_type)
), spells AS (
    SELECT resource_type, property, expected, subject, run, last_place, max(place) AS end_place,
        count(*) AS snapshots
    FROM results WHERE NOT passes GROUP BY ALL
), endings AS (
    SELECT *, count(*) OVER (PARTITION BY subject) > 1 AS relapsed,
        CASE
            WHEN end_place = last_place THEN 'open'
            WHEN EXISTS (FROM results WHERE subject = s.subject AND place = s.end_place + 1)
                THEN 'fixed'
            ELSE 'gone'
        END AS ending
    FROM spells s
)
SELECT resource_type, property, expected, count(ending) AS spell_count,
    count(*) FILTER (ending = 'fixed') AS fixed_count,
    count(*) FILTER (ending = 'open') AS open_count,
    count(*) FILTER (ending = 'gone') AS gone_count,
    avg(snapshots) AS mean_snapshots,
    count(DISTINCT subject) FILTER (relapsed) AS relapsed_resources
FROM setting_checks LEFT JOIN endings USING (resource_type, property, expected)
GROUP BY ALL
