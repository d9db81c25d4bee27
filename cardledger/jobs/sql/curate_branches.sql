SELECT * REPLACE (
    coalesce(branch_zip, 99999) AS branch_zip,
    '(' || branch_phone[1:3] || ')' || branch_phone[4:6] || '-' || branch_phone[7:10]
        AS branch_phone
)
FROM bank_branches
