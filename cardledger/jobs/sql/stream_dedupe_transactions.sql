SELECT DISTINCT * EXCLUDE (received_at)
FROM card_transactions
