SELECT ssn, cust_state, cust_zip, transactions.* EXCLUDE (cust_ssn)
FROM {{current_customer_records}}
LEFT JOIN {{curate_transactions}} AS transactions ON cust_ssn = ssn
