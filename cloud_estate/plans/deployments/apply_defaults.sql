-- uses: filled_inputs
SELECT deployment_id, project_name, project_abbr, license_plate, subscription_id, tenant_id,
    environment, location, location_abbr, jumpbox_sku, tags_text, defaulted_count
FROM filled_inputs
