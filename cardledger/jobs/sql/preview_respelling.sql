SELECT ssn, cust_country,
       if(cust_country = 'USA', 'United States', cust_country) AS new_cust_country
FROM card_customers
