SELECT transaction_id, transaction_value < 0 AS is_refund
FROM card_transactions
