WITH checked AS (
    SELECT *,
           concat_ws(
               ',',
               if(branch_state SIMILAR TO '[A-Za-z]{2}', NULL, 'state'),
               if(branch_zip BETWEEN 10000 AND 99999, NULL, 'zip')
           ) AS failed_rules
    FROM bank_branches
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS is_valid, failed_rules
FROM checked
