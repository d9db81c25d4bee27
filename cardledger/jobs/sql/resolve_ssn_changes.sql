WITH RECURSIVE links AS (
    SELECT ssn, arg_max(new_value, edit_id)::BIGINT AS target
    FROM customer_edits
    WHERE lower(column_name) = 'ssn' AND new_value SIMILAR TO '[0-9]{9}'
    GROUP BY ssn
    HAVING target <> ssn
), walks AS (
    SELECT ssn, target, [ssn] AS visited FROM links
    UNION ALL
    SELECT walks.ssn, links.target, list_append(visited, links.ssn)
    FROM walks JOIN links ON links.ssn = walks.target
    WHERE NOT list_contains(visited, links.ssn)
), finished AS (
    SELECT * FROM walks WHERE target NOT IN (SELECT ssn FROM links)
)
SELECT ssn,
       finished.target AS final_ssn,
       len(visited)::INT AS n_changes,
       finished.target IS NULL AS is_loop,
       (SELECT count(*) FROM card_transactions WHERE cust_ssn = links.ssn) AS n_transactions
FROM links LEFT JOIN finished USING (ssn)
