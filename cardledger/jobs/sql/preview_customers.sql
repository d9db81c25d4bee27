WITH lenders AS (
    SELECT branch_state AS cust_state, branch_phone
    FROM bank_branches
    QUALIFY row_number() OVER (PARTITION BY branch_state ORDER BY branch_code) = 1
), spliced AS (
    SELECT *,
           cust_phone::VARCHAR AS own,
           own[1:2] || branch_phone[3:5] || own[3:9] AS digits
    FROM card_customers LEFT JOIN lenders USING (cust_state)
)
SELECT * EXCLUDE (own, digits),
       array_to_string(list_transform(string_split(lower(first_name), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ')
           AS new_first_name,
       lower(middle_name) AS new_middle_name,
       array_to_string(list_transform(string_split(lower(last_name), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ')
           AS new_last_name,
       concat_ws(',', apt_no, street_name) AS new_full_street_address,
       '(' || digits[1:3] || ')' || digits[4:6] || '-' || digits[7:10] AS new_cust_phone
FROM spliced
