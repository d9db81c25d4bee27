SELECT ssn, middle_name, new_middle_name
FROM {{preview_customers}}
