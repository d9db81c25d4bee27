SELECT *
FROM {{curate_transactions}}
ORDER BY timeid DESC NULLS LAST, transaction_id
