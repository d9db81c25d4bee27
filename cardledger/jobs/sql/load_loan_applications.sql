SELECT *
FROM {{page_records}}
WHERE response_id IN (
    SELECT max(response_id) FROM loan_responses WHERE status_code BETWEEN 200 AND 299 GROUP BY url
)
