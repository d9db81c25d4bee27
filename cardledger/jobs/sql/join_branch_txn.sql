SELECT branch_code, branch_city, branch_state, transactions.* EXCLUDE (branch_code)
FROM bank_branches LEFT JOIN {{curate_transactions}} AS transactions USING (branch_code)
