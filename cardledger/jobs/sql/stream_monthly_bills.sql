WITH standing AS {{dedupe_transactions}}
FROM (WITH card_transactions AS (FROM standing) FROM {{monthly_bill_total}})
