SELECT count(*) AS n_applications,
       count(*) FILTER (application_status = 'Y') AS n_approved,
       n_applications - n_approved AS n_other,
       (20000 * n_approved + n_applications) // nullif(2 * n_applications, 0) / 100
           AS pct_approved,
       (20000 * n_other + n_applications) // nullif(2 * n_applications, 0) / 100 AS pct_other
FROM loan_applications
WHERE education = 'Degree'
