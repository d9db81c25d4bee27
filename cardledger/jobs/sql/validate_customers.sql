WITH checked AS (
    SELECT *,
           concat_ws(
               ',',
               if(ssn BETWEEN 100000000 AND 999999999, NULL, 'ssn'),
               if(credit_card_no SIMILAR TO '[0-9]{16}', NULL, 'card'),
               if(cust_state SIMILAR TO '[A-Za-z]{2}', NULL, 'state'),
               if(cust_zip SIMILAR TO '[0-9]{5}', NULL, 'zip')
           ) AS failed_rules
    FROM card_customers
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS is_valid, failed_rules
FROM checked
