-- The transactions that belong on some bill.
SELECT *, month_start AS bill_month
FROM {{transactions}}
WHERE credit_card_no IS NOT NULL AND timeid IS NOT NULL
