WITH in_state AS (
    FROM {{transactions}} JOIN bank_branches USING (branch_code) WHERE branch_state = 'NY'
), known AS (
    SELECT unnest(['Education', 'Entertainment', 'Healthcare', 'Grocery', 'Test', 'Gas', 'Bills'])
               AS transaction_type
)
SELECT false AS is_total, transaction_type, count(branch_code) AS n_transactions,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM known FULL JOIN in_state USING (transaction_type)
GROUP BY transaction_type
UNION ALL
SELECT true, NULL, count(*), round(sum(amount), 2)::DOUBLE
FROM in_state
