WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY income) - 1) // count(*) OVER () AS tenth
    FROM loan_applications
    WHERE income IS NOT NULL
)
SELECT tenth::INT AS decile, min(income) AS min_income, max(income) AS max_income,
       count(*) AS n_applications,
       count(*) FILTER (application_status = 'Y') AS n_approved,
       (20000 * n_approved + n_applications) // nullif(2 * n_applications, 0) / 100 AS pct_approved
FROM placed
GROUP BY tenth
