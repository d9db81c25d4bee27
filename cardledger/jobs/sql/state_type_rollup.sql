SELECT CASE grouping(branch_state, transaction_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'state' ELSE 'all'
       END AS row_kind,
       branch_state, transaction_type, count(*) AS n_transactions,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}} JOIN bank_branches USING (branch_code)
GROUP BY ROLLUP (branch_state, transaction_type)
