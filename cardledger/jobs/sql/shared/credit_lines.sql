-- The sound lines of the credit feed, typed.
WITH parsed AS (
    SELECT line_id, file_name, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS line
    FROM credit_feed
)
SELECT line_id,
       file_name,
       try_cast(line ->> 'TRANSACTION_ID' AS BIGINT) AS transaction_id,
       try_cast(line ->> 'DAY' AS BIGINT) AS txn_day,
       try_cast(line ->> 'MONTH' AS BIGINT) AS txn_month,
       try_cast(line ->> 'YEAR' AS BIGINT) AS txn_year,
       line ->> 'CREDIT_CARD_NO' AS credit_card_no,
       try_cast(line ->> 'CUST_SSN' AS BIGINT) AS cust_ssn,
       try_cast(line ->> 'BRANCH_CODE' AS BIGINT) AS branch_code,
       line ->> 'TRANSACTION_TYPE' AS transaction_type,
       try_cast(line ->> 'TRANSACTION_VALUE' AS DOUBLE) AS transaction_value
FROM parsed
WHERE json_type(line) = 'OBJECT'
  AND list_has_all(
      ['NULL', 'BIGINT', 'UBIGINT'],
      json_type(line, ['TRANSACTION_ID', 'DAY', 'MONTH', 'YEAR', 'CUST_SSN', 'BRANCH_CODE'])
  )
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(line, ['TRANSACTION_VALUE']))
