SELECT ssn, cust_state, card_customers.last_updated, branch_code, branch_city, branch_phone
FROM card_customers LEFT JOIN bank_branches ON cust_state = branch_state
