SELECT txn_year, txn_month, count(*) AS n_rows
FROM card_transactions
WHERE txn_year IS NOT NULL AND txn_month IS NOT NULL
GROUP BY txn_year, txn_month
