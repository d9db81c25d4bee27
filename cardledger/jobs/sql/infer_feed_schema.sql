WITH lines AS (
    SELECT 'credit' AS feed, json_text FROM credit_feed
    UNION ALL
    SELECT 'customer', json_text FROM customer_feed
), parsed AS (
    SELECT feed, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS line FROM lines
), fields AS (
    SELECT feed, unnest(json_keys(line)) AS field_name,
           nullif(replace(unnest(json_type(line, '$.*')), 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM parsed
    WHERE json_type(line) = 'OBJECT'
)
SELECT feed,
       field_name,
       CASE string_agg(DISTINCT kind, ' ' ORDER BY kind)
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'BIGINT DOUBLE' THEN 'double'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'OBJECT' THEN 'struct'
           WHEN 'ARRAY' THEN 'array'
           ELSE 'string'
       END AS inferred_type,
       count(kind) AS n_filled
FROM fields
GROUP BY feed, field_name
