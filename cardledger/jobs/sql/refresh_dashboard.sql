SELECT 'txn_type_ranking' AS chart, transaction_type AS label, n_transactions::DOUBLE AS value
FROM {{txn_type_ranking}}
UNION ALL
SELECT 'customers_by_state', cust_state, n_customers FROM {{customers_by_state}}
UNION ALL
SELECT 'top_customers', cust_ssn::VARCHAR, total_value FROM {{top_customers}}
UNION ALL
SELECT 'top_months', month_no::VARCHAR, n_transactions FROM {{top_months}}
UNION ALL
SELECT 'top_healthcare_branches', branch_code::VARCHAR, total_value
FROM {{top_healthcare_branches}}
WHERE is_top_ten
UNION ALL
SELECT 'self_employed_approval', unnest(['approved', 'other']), unnest([pct_approved, pct_other])
FROM {{self_employed_approval}}
UNION ALL
SELECT 'married_male_rejection', unnest(['rejected', 'other']), unnest([pct_rejected, pct_other])
FROM {{married_male_rejection}}
