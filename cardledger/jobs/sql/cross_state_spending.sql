SELECT cust_state, branch_state, count(DISTINCT cust_ssn) AS n_customers,
       count(*) AS n_transactions, round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}}
LEFT JOIN {{current_customer_records}} ON ssn = cust_ssn
LEFT JOIN bank_branches USING (branch_code)
GROUP BY cust_state, branch_state
