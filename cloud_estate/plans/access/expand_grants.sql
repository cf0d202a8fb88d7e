-- uses: current_inventory
SELECT object_id, 'Contributor' AS role, '/subscriptions/' || subscription_id AS scope
FROM identities JOIN deployments USING (license_plate)
WHERE account_type = 'servicePrincipal' AND subscription_id <> ''
UNION
SELECT object_id, 'Storage Blob Data Contributor',
    '/subscriptions/' || r.subscription_id || '/resourceGroups/' || resource_group
        || '/providers/Microsoft.Storage/storageAccounts/' || name
FROM identities
JOIN deployments USING (license_plate)
JOIN current_inventory r USING (deployment_id)
WHERE account_type IN ('user', 'servicePrincipal') AND resource_key = 'storage'
    AND r.subscription_id <> '' AND resource_group <> '' AND name <> ''
