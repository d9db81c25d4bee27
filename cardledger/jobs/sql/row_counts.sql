SELECT 'card_customers' AS table_name, count(*) AS n_rows FROM card_customers
UNION ALL SELECT 'bank_branches', count(*) FROM bank_branches
UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
UNION ALL SELECT 'loan_applications', count(*) FROM loan_applications
UNION ALL SELECT 'credit_feed', count(*) FROM credit_feed
UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
UNION ALL SELECT 'customer_edits', count(*) FROM customer_edits
UNION ALL SELECT 'loan_responses', count(*) FROM loan_responses
UNION ALL SELECT 'report_requests', count(*) FROM report_requests
