SELECT * EXCLUDE (instant)
FROM {{customer_versions}}
QUALIFY row_number() OVER (PARTITION BY ssn ORDER BY instant DESC NULLS LAST) = 1
