-- One record per customer and instant; the records with unreadable times share a null instant.
SELECT *,
       CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(last_updated AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant
FROM card_customers
QUALIFY row_number() OVER (
    PARTITION BY ssn, instant
    ORDER BY first_name, middle_name, last_name, credit_card_no, apt_no, street_name, cust_city,
             cust_state, cust_country, cust_zip, cust_phone, cust_email, last_updated
) = 1
