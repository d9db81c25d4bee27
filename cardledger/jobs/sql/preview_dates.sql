SELECT transaction_id, txn_year, txn_month, txn_day, timeid
FROM {{transactions}}
