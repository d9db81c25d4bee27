WITH screened AS (
    SELECT *,
           lower(column_name) AS cell,
           CASE WHEN ssn NOT IN (SELECT ssn FROM card_customers) THEN 'unknown_customer'
                WHEN cell NOT IN (
                    'ssn', 'first_name', 'middle_name', 'last_name', 'credit_card_no',
                    'full_street_address', 'cust_city', 'cust_state', 'cust_country', 'cust_zip',
                    'cust_phone', 'cust_email', 'last_updated'
                ) THEN 'unknown_column'
                WHEN cell = 'ssn' AND NOT regexp_full_match(coalesce(new_value, ''), '[0-9]{9}')
                    THEN 'bad_value'
           END AS fault
    FROM customer_edits
), ranked AS (
    SELECT *, edit_id = max(edit_id) OVER (PARTITION BY ssn, cell, fault) AS is_last
    FROM screened
), claims AS (
    SELECT ssn, ssn AS number FROM card_customers
    UNION
    SELECT ssn, try_cast(new_value AS BIGINT)
    FROM ranked
    WHERE cell = 'ssn' AND fault IS NULL AND is_last
)
SELECT edit_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN NOT is_last THEN 'superseded'
            WHEN cell = 'ssn' AND EXISTS (
                FROM claims
                WHERE number = try_cast(new_value AS BIGINT) AND claims.ssn <> ranked.ssn
            ) THEN 'collision'
            ELSE 'applied'
       END AS outcome
FROM ranked
