SELECT (row_number() OVER (
           ORDER BY transaction_id, timeid, credit_card_no, cust_ssn, branch_code, transaction_value
       ))::INT AS row_no,
       *
FROM {{curate_transactions}}
WHERE transaction_type = 'Healthcare'
QUALIFY row_no <= 100
