WITH specs AS (
    SELECT *, unnest(if(len(listed) = 0, [NULL], listed)) AS port_spec
    FROM (
        SELECT *, list_distinct(list_concat([dst_port_range], dst_port_ranges)) AS listed
        FROM traffic_rules
    )
), readable AS (
    SELECT spec, TRY_CAST(ends[1] AS INTEGER) AS low, TRY_CAST(ends[-1] AS INTEGER) AS high
    FROM (
        SELECT spec, string_split(replace(trim(spec, ' '), '*', '0-65535'), '-') AS ends
        FROM (SELECT DISTINCT unnest([src_port_range, port_spec]) AS spec FROM specs)
        WHERE regexp_full_match(spec, ' *(\*|[0-9]{1,5}(-[0-9]{1,5})?) *')
    )
    WHERE low <= high AND high <= 65535
), judged AS (
    SELECT rule_set, rule_name, port_spec, priority, s, d,
        CASE
            WHEN s.low IS NULL THEN 'bad_source'
            WHEN port_spec IS NULL THEN 'no_ports'
            WHEN d.low IS NULL THEN 'bad_destination'
        END AS error
    FROM specs
    LEFT JOIN readable s ON s.spec = src_port_range
    LEFT JOIN readable d ON d.spec = port_spec
)
SELECT rule_set, rule_name, port_spec, priority,
    if(error IS NULL, s.low, NULL) AS src_first, if(error IS NULL, s.high, NULL) AS src_last,
    if(error IS NULL, d.low, NULL) AS dst_first, if(error IS NULL, d.high, NULL) AS dst_last, error
FROM judged
