WITH periods AS (
    SELECT ssn, cust_state, cust_zip,
           if(version_no = 1, DATE '-infinity', valid_from::DATE) AS first_day,
           coalesce(valid_to::DATE, DATE 'infinity') AS next_day
    FROM {{customer_history}}
)
SELECT transaction_id, timeid, cust_ssn, transaction_value, cust_state, cust_zip
FROM {{transactions}}
LEFT JOIN periods ON ssn = cust_ssn AND timeid >= first_day AND timeid < next_day
