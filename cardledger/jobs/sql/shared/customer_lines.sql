-- The sound lines of the customer feed, typed.
WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS line
    FROM customer_feed
)
SELECT line_id,
       try_cast(line ->> 'SSN' AS BIGINT) AS ssn,
       line ->> 'FIRST_NAME' AS first_name,
       line ->> 'MIDDLE_NAME' AS middle_name,
       line ->> 'LAST_NAME' AS last_name,
       line ->> 'CREDIT_CARD_NO' AS credit_card_no,
       line ->> 'APT_NO' AS apt_no,
       line ->> 'STREET_NAME' AS street_name,
       line ->> 'CUST_CITY' AS cust_city,
       line ->> 'CUST_STATE' AS cust_state,
       line ->> 'CUST_COUNTRY' AS cust_country,
       line ->> 'CUST_ZIP' AS cust_zip,
       try_cast(line ->> 'CUST_PHONE' AS BIGINT) AS cust_phone,
       line ->> 'CUST_EMAIL' AS cust_email,
       line ->> 'LAST_UPDATED' AS last_updated
FROM parsed
WHERE json_type(line) = 'OBJECT'
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(line, ['SSN', 'CUST_PHONE']))
