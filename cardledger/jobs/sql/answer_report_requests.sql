WITH requests AS {{valid_requests}},
facts AS (
    SELECT transactions.*, cust_zip, branch_state
    FROM {{transactions}} AS transactions
    LEFT JOIN {{current_customer_records}} ON ssn = cust_ssn
    LEFT JOIN bank_branches USING (branch_code)
), matches AS (
    SELECT request_id, amount
    FROM requests JOIN facts
      ON cust_zip = zip_text AND year(timeid) = asked_year AND month(timeid) = asked_month
    WHERE report = 'zip_month'
    UNION ALL
    SELECT request_id, amount
    FROM requests JOIN facts ON transaction_type = upper(type_text[1]) || lower(type_text[2:])
    WHERE report = 'type_total'
    UNION ALL
    SELECT request_id, amount
    FROM requests JOIN facts ON branch_state = upper(state_text)
    WHERE report = 'state_total'
    UNION ALL
    SELECT request_id, amount
    FROM requests JOIN facts
      ON credit_card_no = card_text AND year(timeid) = asked_year AND month(timeid) = asked_month
    WHERE report = 'bill'
    UNION ALL
    SELECT request_id, amount
    FROM requests JOIN facts ON cust_ssn = asked_ssn AND timeid BETWEEN first_day AND last_day
    WHERE report = 'date_range'
), answers AS (
    SELECT request_id, count(*) AS n, round(sum(amount), 2)::DOUBLE AS total_value
    FROM matches
    GROUP BY request_id
)
SELECT request_id, report, coalesce(n, 0) AS n_transactions, total_value
FROM requests LEFT JOIN answers USING (request_id)
WHERE report <> 'customer'
