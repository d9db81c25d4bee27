SELECT request_id, customers.*
FROM {{valid_requests}} JOIN {{curate_customers}} AS customers ON ssn = asked_ssn
WHERE report = 'customer'
