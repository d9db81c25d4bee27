SELECT DISTINCT *
FROM card_customers
