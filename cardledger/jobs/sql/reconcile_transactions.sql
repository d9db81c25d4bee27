WITH standing AS (
    SELECT * EXCLUDE (n_deliveries) FROM {{dedupe_transactions}}
), others AS (
    FROM card_transactions EXCEPT ALL FROM standing
), checked AS (
    WITH card_transactions AS (FROM standing) FROM {{validate_transactions}}
), screened AS (
    WITH card_transactions AS (FROM checked)
    SELECT transaction_id, timeid, credit_card_no, cust_ssn, branch_code, transaction_type,
           transaction_value,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN cust_ssn NOT IN (SELECT ssn FROM card_customers) THEN 'unknown_customer'
                WHEN (branch_code IN (SELECT branch_code FROM bank_branches)) IS NOT TRUE
                    THEN 'unknown_branch'
           END AS fault
    FROM {{transactions}}
)
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN transaction_value > 0 AND transaction_id > min(transaction_id) OVER (
                PARTITION BY fault, credit_card_no, timeid, branch_code, transaction_type,
                             transaction_value
            ) THEN 'double_charge'
            ELSE 'accepted'
       END AS outcome
FROM screened
UNION ALL
FROM (WITH card_transactions AS (FROM others) SELECT *, 'superseded' FROM {{curate_transactions}})
