WITH candidates AS (
    FROM {{current_customer_records}}
    UNION ALL BY NAME
    FROM {{customer_lines}} WHERE ssn IS NOT NULL
)
SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN ssn IN (SELECT ssn FROM card_customers) THEN 'updated'
            ELSE 'inserted'
       END AS origin
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY ssn
    ORDER BY CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                  THEN try_cast(last_updated AS TIMESTAMPTZ) END DESC NULLS LAST,
             line_id DESC NULLS LAST
) = 1
