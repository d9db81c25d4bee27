SELECT ssn, digits,
       '(' || digits[1:3] || ')' || digits[4:6] || '-' || digits[7:10] AS new_cust_phone
FROM {{preview_spliced_phones}}
