-- Every catalog template, filled in for every deployment.
-- uses: filled_inputs
SELECT deployment_id, template,
    array_to_string([
        CASE piece
            WHEN '{p}' THEN project_abbr WHEN '{e}' THEN environment WHEN '{l}' THEN location_abbr
            WHEN '{n}' THEN license_plate WHEN '{s}' THEN jumpbox_sku
            WHEN '{t}' THEN coalesce(tenant_id, '') ELSE piece
        END
        FOR piece IN regexp_extract_all(template, '\{[pelnst]\}|\{|[^{]+')
    ], '') AS filled
FROM filled_inputs, (
    SELECT DISTINCT unnest([name_template, group_template] || map_values(property_templates))
    FROM resource_catalog
) templates(template)
