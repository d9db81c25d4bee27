SELECT timeid,
       transaction_type,
       count(*) FILTER (received_at::DATE - timeid <= 7) AS n_transactions,
       round(sum(amount) FILTER (received_at::DATE - timeid <= 7), 2)::DOUBLE AS total_value,
       count(*) - n_transactions AS n_late
FROM {{transactions}}
WHERE timeid IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY timeid, transaction_type
