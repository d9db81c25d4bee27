SELECT credit_card_no, count(*) AS n_transactions, round(sum(amount), 2)::DOUBLE AS total_value,
       (row_number() OVER (ORDER BY total_value DESC NULLS LAST, credit_card_no))::INT AS rank_no
FROM {{transactions}}
WHERE credit_card_no IS NOT NULL
GROUP BY credit_card_no
QUALIFY rank_no <= 10
