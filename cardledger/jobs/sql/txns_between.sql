SELECT *
FROM {{curate_transactions}}
WHERE timeid BETWEEN DATE '2023-01-31' AND DATE '2024-10-31'
