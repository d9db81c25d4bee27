WITH totals AS (
    SELECT cust_state, ssn, first_name, last_name, round(sum(amount), 2)::DOUBLE AS total_value
    FROM {{transactions}} JOIN {{current_customer_records}} ON ssn = cust_ssn
    WHERE cust_state IS NOT NULL
    GROUP BY ALL
)
SELECT cust_state,
       (row_number() OVER (PARTITION BY cust_state ORDER BY total_value DESC NULLS LAST, ssn))::INT
           AS rank_no,
       ssn, first_name, last_name, total_value
FROM totals
QUALIFY rank_no <= 10
