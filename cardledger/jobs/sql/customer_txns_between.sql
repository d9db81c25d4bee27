SELECT request_id, transactions.*
FROM {{valid_requests}} JOIN {{curate_transactions}} AS transactions ON cust_ssn = asked_ssn
WHERE report = 'date_range' AND timeid BETWEEN first_day AND last_day
