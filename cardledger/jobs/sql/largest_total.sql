SELECT first(branch_code ORDER BY total_value DESC, branch_code) AS branch_code,
       max(total_value) AS total_value
FROM {{totals_in_key_order}}
WHERE total_value IS NOT NULL
