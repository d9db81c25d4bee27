SELECT credit_card_no, bill_month, count(*) AS n_transactions,
       round(sum(amount), 2)::DOUBLE AS total_monthly_bill
FROM {{billable}}
GROUP BY credit_card_no, bill_month
