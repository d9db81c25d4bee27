SELECT *
FROM loan_applications
WHERE self_employed = 'Yes' AND application_status = 'Y'
