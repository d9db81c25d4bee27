-- The applications on every successful answer whose body is a JSON array of objects.
WITH pages AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN body::JSON END AS page
    FROM loan_responses
    WHERE status_code BETWEEN 200 AND 299
), sound_pages AS (
    SELECT response_id, json_extract(page, '$[*]') AS records
    FROM pages
    WHERE json_type(page) = 'ARRAY'
      AND list_filter(records, lambda record: json_type(record) <> 'OBJECT') = []
), elements AS (
    SELECT response_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM sound_pages
)
SELECT response_id,
       record_no,
       CASE WHEN json_type(record, 'Application_ID') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Application_ID' AS BIGINT) END AS application_id,
       record ->> 'Gender' AS gender,
       record ->> 'Married' AS married,
       record ->> 'Dependents' AS dependents,
       record ->> 'Education' AS education,
       record ->> 'Self_Employed' AS self_employed,
       CASE WHEN json_type(record, 'Income') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Income' AS BIGINT) END AS income,
       CASE WHEN json_type(record, 'Loan_Amount') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Loan_Amount' AS BIGINT) END AS loan_amount,
       CASE WHEN json_type(record, 'Credit_History') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Credit_History' AS BIGINT) END AS credit_history,
       record ->> 'Application_Status' AS application_status,
       coalesce(array_to_string(list_sort(list_filter(json_keys(record), lambda name: name NOT IN (
           'Application_ID', 'Gender', 'Married', 'Dependents', 'Education', 'Self_Employed',
           'Income', 'Loan_Amount', 'Credit_History', 'Application_Status'
       ))), ','), '') AS extra_keys
FROM elements
