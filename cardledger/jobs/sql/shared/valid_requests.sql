-- The well-formed report requests.
SELECT report_requests.*, try_cast(ssn_text AS BIGINT) AS asked_ssn,
       try_cast(year_text AS BIGINT) AS asked_year, try_cast(month_text AS BIGINT) AS asked_month,
       try_cast(start_text AS DATE) AS first_day, try_cast(end_text AS DATE) AS last_day
FROM report_requests JOIN {{validate_report_requests}} USING (request_id)
WHERE is_valid
