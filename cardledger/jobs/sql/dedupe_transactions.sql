SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_deliveries
FROM card_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, txn_day, txn_month, txn_year, credit_card_no, cust_ssn, branch_code,
             transaction_type, transaction_value
) = 1
