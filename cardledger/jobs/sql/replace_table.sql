SELECT * REPLACE (if(cust_country = 'USA', 'United States', cust_country) AS cust_country)
FROM card_customers
