SELECT customers.* EXCLUDE (ssn), transactions.* EXCLUDE (credit_card_no)
FROM {{curate_customers}} AS customers
JOIN {{curate_transactions}} AS transactions ON cust_ssn = ssn
WHERE cust_zip = '00420' AND year(timeid) = 2024 AND month(timeid) = 3
