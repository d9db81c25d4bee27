SELECT branch_state, transaction_type, count(*) AS n_transactions,
       round(sum(amount), 2)::DOUBLE AS total_value, max(received_at) AS last_received_at
FROM {{transactions}} LEFT JOIN bank_branches USING (branch_code)
GROUP BY branch_state, transaction_type
