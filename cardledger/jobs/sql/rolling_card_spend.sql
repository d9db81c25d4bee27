SELECT credit_card_no,
       timeid,
       round(sum(amount), 2)::DOUBLE AS day_value,
       (sum(count(*)) OVER recent)::BIGINT AS n_30_days,
       round(sum(sum(amount)) OVER recent, 2)::DOUBLE AS value_30_days
FROM {{billable}}
GROUP BY credit_card_no, timeid
WINDOW recent AS (PARTITION BY credit_card_no ORDER BY timeid RANGE INTERVAL 29 DAYS PRECEDING)
