WITH members AS (
    SELECT 'self_employed' AS cohort, submitted_at, application_status = 'Y' AS is_match
    FROM loan_applications
    WHERE self_employed = 'Yes'
    UNION ALL
    SELECT 'married_male', submitted_at, application_status = 'N'
    FROM loan_applications
    WHERE married = 'Yes' AND gender = 'Male'
)
SELECT cohort,
       date_trunc('month', submitted_at)::DATE AS month_start,
       count(*) AS n_applications,
       count(*) FILTER (is_match) AS n_matching,
       n_applications - n_matching AS n_other,
       (20000 * n_matching + n_applications) // nullif(2 * n_applications, 0) / 100 AS pct_matching
FROM members
GROUP BY cohort, month_start
