SELECT transaction_id, transaction_value, round(amount, 2)::DOUBLE AS rounded_value
FROM {{transactions}}
