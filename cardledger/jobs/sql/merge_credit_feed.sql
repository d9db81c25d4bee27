WITH last_lines AS (
    SELECT *
    FROM {{credit_lines}}
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
), incoming AS (
    WITH card_transactions AS (FROM last_lines) FROM {{curate_transactions}}
)
SELECT *, 'kept' AS origin
FROM {{curate_transactions}} ANTI JOIN incoming USING (transaction_id)
UNION ALL
SELECT *,
       if(transaction_id IN (SELECT transaction_id FROM card_transactions), 'updated', 'inserted')
FROM incoming
