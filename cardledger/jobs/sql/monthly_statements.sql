WITH totals AS (
    SELECT cust_ssn, credit_card_no, bill_month, count(*) AS n, round(sum(amount), 2) AS total
    FROM {{billable}}
    GROUP BY ALL
)
SELECT cust_ssn, totals.credit_card_no, bill_month, first_name, last_name, full_street_address,
       cust_zip, cust_phone, n AS n_transactions, total::DOUBLE AS total_value,
       (sum(total) OVER (
           PARTITION BY cust_ssn, totals.credit_card_no, year(bill_month) ORDER BY bill_month
       ))::DOUBLE AS year_to_date
FROM totals JOIN {{curate_customers}} ON ssn = cust_ssn
