WITH merged AS (
    SELECT * EXCLUDE (origin) FROM {{upsert_customer_feed}}
), edited AS MATERIALIZED (
    WITH card_customers AS (FROM merged) FROM {{update_customers}}
), totals AS (
    SELECT original_ssn, count(*) AS n, sum(transaction_value::VARCHAR::DECIMAL(30, 6)) AS amount
    FROM {{merge_credit_feed}} LEFT JOIN edited ON cust_ssn = original_ssn
    GROUP BY original_ssn
), everyone AS (
    FROM edited UNION ALL BY NAME SELECT NULL::BIGINT AS original_ssn
)
SELECT everyone.*, coalesce(n, 0) AS n_transactions, round(amount, 2)::DOUBLE AS total_value
FROM everyone LEFT JOIN totals ON everyone.original_ssn IS NOT DISTINCT FROM totals.original_ssn
