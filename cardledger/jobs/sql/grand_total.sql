SELECT count(*) AS n_transactions, round(sum(amount), 2)::DOUBLE AS total_value
FROM {{transactions}}
