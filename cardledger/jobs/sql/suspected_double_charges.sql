SELECT credit_card_no, timeid, branch_code, transaction_type, transaction_value,
       count(DISTINCT transaction_id) AS n_charges,
       min(transaction_id) AS first_transaction_id,
       max(transaction_id) AS last_transaction_id,
       round(min(amount) * (n_charges - 1), 2)::DOUBLE AS excess_value
FROM {{billable}}
WHERE transaction_value > 0 AND branch_code IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY credit_card_no, timeid, branch_code, transaction_type, transaction_value
HAVING n_charges > 1
