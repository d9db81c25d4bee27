WITH checked AS (
    SELECT * EXCLUDE (received_at, timeid, month_start, amount),
           concat_ws(
               ',',
               if(cust_ssn BETWEEN 100000000 AND 999999999, NULL, 'ssn'),
               if(credit_card_no SIMILAR TO '[0-9]{16}', NULL, 'card'),
               if(year(timeid) BETWEEN 1900 AND 2099, NULL, 'date'),
               if(transaction_type SIMILAR TO '[A-Za-z]+' AND lower(transaction_type)
                  SIMILAR TO 'education|entertainment|healthcare|grocery|test|gas|bills',
                  NULL, 'type')
           ) AS failed_rules
    FROM {{transactions}}
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS is_valid, failed_rules
FROM checked
