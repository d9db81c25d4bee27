SELECT transaction_id, timeid, credit_card_no, cust_ssn, branch_code, transaction_type,
       transaction_value
FROM {{transactions}}
