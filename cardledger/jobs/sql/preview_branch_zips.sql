SELECT branch_code, branch_zip, coalesce(branch_zip, 99999) AS new_branch_zip,
       count(transaction_id) AS n_transactions
FROM bank_branches LEFT JOIN card_transactions USING (branch_code)
GROUP BY branch_code, branch_zip
