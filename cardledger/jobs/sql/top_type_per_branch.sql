SELECT branch_code, transaction_type, round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}}
WHERE branch_code IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
GROUP BY branch_code, transaction_type
QUALIFY row_number() OVER (PARTITION BY branch_code ORDER BY total_value DESC, transaction_type) = 1
