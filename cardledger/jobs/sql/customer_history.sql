SELECT ssn,
       (row_number() OVER by_age)::INT AS version_no,
       instant AS valid_from,
       lead(instant) OVER by_age AS valid_to,
       * EXCLUDE (ssn, last_updated, instant)
FROM {{customer_versions}}
WHERE instant IS NOT NULL
WINDOW by_age AS (PARTITION BY ssn ORDER BY instant)
