SELECT * EXCLUDE (received_at), count(*) AS n_copies, min(received_at) AS first_received_at
FROM card_transactions
GROUP BY ALL
