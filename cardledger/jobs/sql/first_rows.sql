SELECT *
FROM card_transactions
ORDER BY ALL
LIMIT 20
