SELECT credit_card_no,
       row_number() OVER (
           PARTITION BY credit_card_no
           ORDER BY timeid DESC, transaction_id, cust_ssn, branch_code, transaction_type,
                    transaction_value
       ) AS line_no,
       transaction_id, timeid, cust_ssn, branch_code, transaction_type, transaction_value,
       round(sum(amount) OVER (PARTITION BY credit_card_no), 2)::DOUBLE AS total_monthly_bill
FROM {{billable}}
WHERE bill_month = DATE '2024-03-01'
