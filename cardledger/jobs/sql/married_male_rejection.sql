SELECT count(*) AS n_applications,
       count(*) FILTER (application_status = 'N') AS n_rejected,
       n_applications - n_rejected AS n_other,
       (20000 * n_rejected + n_applications) // nullif(2 * n_applications, 0) / 100
           AS pct_rejected,
       (20000 * n_other + n_applications) // nullif(2 * n_applications, 0) / 100 AS pct_other
FROM loan_applications
WHERE married = 'Yes' AND gender = 'Male'
