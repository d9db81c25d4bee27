WITH latest AS {{current_customer_records}},
     cleansed AS (WITH card_customers AS (FROM latest) FROM {{preview_customers}})
SELECT ssn, new_first_name AS first_name, new_middle_name AS middle_name,
       new_last_name AS last_name, credit_card_no, new_full_street_address AS full_street_address,
       cust_city, cust_state, cust_country, cust_zip, new_cust_phone AS cust_phone, cust_email,
       last_updated
FROM cleansed
