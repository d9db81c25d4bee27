WITH calendar AS (
    SELECT branch_code,
           unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM bank_branches
), totals AS (
    SELECT branch_code, month_start, count(timeid) AS n_transactions,
           coalesce(round(sum(amount), 2), 0) AS total
    FROM calendar LEFT JOIN {{transactions}} USING (branch_code, month_start)
    GROUP BY branch_code, month_start
)
SELECT branch_code, month_start, n_transactions, total::DOUBLE AS total_value,
       (total - lag(total) OVER (PARTITION BY branch_code ORDER BY month_start))::DOUBLE
           AS change_value,
       (row_number() OVER (PARTITION BY month_start ORDER BY total DESC, branch_code))::INT
           AS rank_no
FROM totals
