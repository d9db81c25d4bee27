WITH lists (table_name, failures) AS (
    SELECT 'card_customers', failed_rules FROM {{validate_customers}}
    UNION ALL
    SELECT 'bank_branches', failed_rules FROM {{validate_branches}}
    UNION ALL
    SELECT 'card_transactions', failed_rules FROM {{validate_transactions}}
    UNION ALL
    SELECT 'report_requests', failed_fields FROM {{validate_report_requests}}
)
SELECT table_name, rule, count(*) AS n_failed
FROM (SELECT table_name, unnest(string_split(failures, ',')) AS rule FROM lists)
WHERE rule <> ''
GROUP BY table_name, rule
