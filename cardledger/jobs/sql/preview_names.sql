SELECT ssn, first_name, new_first_name, last_name, new_last_name
FROM {{preview_customers}}
