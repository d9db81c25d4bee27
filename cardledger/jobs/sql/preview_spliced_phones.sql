SELECT ssn, cust_phone, branch_phone,
       (cust_phone::VARCHAR)[1:2] || branch_phone[3:5] || (cust_phone::VARCHAR)[3:9] AS digits
FROM {{preview_customers}}
