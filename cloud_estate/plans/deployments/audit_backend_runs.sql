-- uses: backend_names
WITH complete AS (
    FROM backend_runs
    WHERE subscription_id <> '' AND resource_group <> '' AND account <> '' AND container <> ''
), compared AS (
    SELECT run_id, deployment_id, expected_account, list_sort(list_distinct([
        if(account <> expected_account, 'account', NULL),
        if(container <> expected_container, 'container', NULL),
        if(resource_group <> expected_group, 'resource_group', NULL)
    ])) AS wrong
    FROM complete JOIN backend_names USING (subscription_id)
), closest AS (
    FROM compared
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY len(wrong), deployment_id) = 1
), counted AS (
    SELECT run_id, count(DISTINCT account) OVER (PARTITION BY subscription_id) AS account_count
    FROM complete
)
SELECT run_id, account,
    CASE
        WHEN account_count IS NULL THEN 'bad_input'
        WHEN deployment_id IS NULL THEN 'no_deployment'
        WHEN len(wrong) > 0 THEN 'misnamed'
        ELSE 'ok'
    END AS status,
    deployment_id, expected_account,
    if(deployment_id IS NULL, NULL, coalesce(array_to_string(wrong, ','), '')) AS wrong_fields,
    account_count
FROM backend_runs LEFT JOIN closest USING (run_id) LEFT JOIN counted USING (run_id)
