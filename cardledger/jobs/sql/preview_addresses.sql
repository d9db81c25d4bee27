SELECT ssn, apt_no, street_name, new_full_street_address
FROM {{preview_customers}}
