SELECT concat_ws(
           ',',
           if(grouping(gender) = 0, 'gender', NULL),
           if(grouping(married) = 0, 'married', NULL),
           if(grouping(self_employed) = 0, 'self_employed', NULL),
           if(grouping(education) = 0, 'education', NULL)
       ) AS grouped_by,
       gender, married, self_employed, education,
       count(*) AS n_applications,
       count(*) FILTER (application_status = 'Y') AS n_approved,
       count(*) FILTER (application_status = 'N') AS n_rejected,
       (20000 * n_approved + n_applications) // nullif(2 * n_applications, 0) / 100
           AS pct_approved,
       (20000 * n_rejected + n_applications) // nullif(2 * n_applications, 0) / 100 AS pct_rejected
FROM loan_applications
GROUP BY CUBE (gender, married, self_employed, education)
HAVING n_applications > 0
