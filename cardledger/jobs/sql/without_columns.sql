SELECT * EXCLUDE (cust_ssn, credit_card_no)
FROM card_transactions
