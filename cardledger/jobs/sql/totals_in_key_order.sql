SELECT branch_code, count(*) AS n_transactions, round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}}
WHERE branch_code IS NOT NULL
GROUP BY branch_code
ORDER BY branch_code
