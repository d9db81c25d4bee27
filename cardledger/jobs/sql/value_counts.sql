SELECT cust_state, count(*) AS n_rows
FROM card_customers
WHERE cust_state IS NOT NULL
GROUP BY cust_state
