-- Raw transactions with their date and their value as an exact decimal.
SELECT *,
       CASE WHEN txn_year BETWEEN 1000 AND 9999
            THEN try(make_date(txn_year, txn_month, txn_day)) END AS timeid,
       date_trunc('month', timeid)::DATE AS month_start,
       transaction_value::VARCHAR::DECIMAL(30, 6) AS amount
FROM card_transactions
