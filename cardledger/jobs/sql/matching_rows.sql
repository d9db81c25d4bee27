SELECT *
FROM card_transactions
WHERE transaction_type = 'Gas' AND txn_year = 2024
