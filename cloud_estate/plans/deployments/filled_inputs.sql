-- Every deployment with its omitted inputs filled in.
SELECT * REPLACE (
        coalesce(project_name, 'unnamed') AS project_name,
        coalesce(project_abbr, 'app') AS project_abbr,
        coalesce(license_plate, '000000') AS license_plate,
        coalesce(environment, 'dev') AS environment,
        coalesce(location, 'Canada Central') AS location,
        coalesce(location_abbr, 'ca') AS location_abbr,
        coalesce(jumpbox_sku, 'Standard_F2s_v2') AS jumpbox_sku
    ),
    coalesce(array_to_string([
        k || '=' || tags[k] FOR k IN list_sort(map_keys(tags))
    ], ';'), '') AS tags_text,
    CAST(8 - list_count([d.project_name, d.project_abbr, d.license_plate, d.environment, d.location,
        d.location_abbr, d.jumpbox_sku, CAST(d.tags AS VARCHAR)]) AS INTEGER) AS defaulted_count
FROM deployments d
