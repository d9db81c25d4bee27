SELECT *
FROM {{curate_transactions}}
WHERE year(timeid) = 2024 AND month(timeid) = 12
