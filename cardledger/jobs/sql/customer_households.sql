WITH RECURSIVE keys AS (
    SELECT ssn, ['address', apt_no, street_name, cust_zip] AS shared
    FROM card_customers
    WHERE apt_no <> '' AND street_name <> '' AND cust_zip <> ''
    UNION
    SELECT ssn, ['card', credit_card_no] FROM card_customers WHERE credit_card_no <> ''
    UNION
    SELECT ssn, ['email', lower(cust_email)]
    FROM card_customers
    WHERE lower(cust_email) NOT IN ('', 'none@example.com')
), links AS (
    SELECT DISTINCT one.ssn AS member, other.ssn AS neighbour
    FROM keys AS one JOIN keys AS other USING (shared)
), reached AS (
    SELECT ssn, ssn AS member FROM card_customers
    UNION
    SELECT ssn, neighbour FROM reached JOIN links USING (member)
)
SELECT ssn, min(member) AS household_id, count(DISTINCT member) AS n_members
FROM reached
GROUP BY ssn
