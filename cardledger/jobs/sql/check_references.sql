WITH failing AS (
    SELECT 'customer' AS kind, cust_ssn::VARCHAR AS missing_value, amount
    FROM {{transactions}} ANTI JOIN card_customers ON cust_ssn = ssn
    UNION ALL
    SELECT 'branch', branch_code::VARCHAR, amount
    FROM {{transactions}} ANTI JOIN bank_branches USING (branch_code)
    UNION ALL
    SELECT 'card', credit_card_no, amount
    FROM {{transactions}} ANTI JOIN card_customers USING (credit_card_no)
)
SELECT kind, missing_value, count(*) AS n_transactions, round(sum(amount), 2)::DOUBLE AS total_value
FROM failing
GROUP BY kind, missing_value
