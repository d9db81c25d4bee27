SELECT cust_zip, month_start, count(DISTINCT ssn) AS n_customers, count(*) AS n_transactions,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}} JOIN {{current_customer_records}} ON ssn = cust_ssn
WHERE cust_zip IS NOT NULL AND timeid IS NOT NULL
GROUP BY cust_zip, month_start
