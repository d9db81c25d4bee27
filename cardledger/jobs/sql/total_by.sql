SELECT cust_ssn, count(*) AS n_transactions, round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}}
WHERE cust_ssn IS NOT NULL
GROUP BY cust_ssn
