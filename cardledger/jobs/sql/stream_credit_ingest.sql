SELECT feed.file_name,
       count(sound.line_id) AS n_loaded,
       count(*) FILTER (sound.line_id IS NULL AND json_text NOT SIMILAR TO '\s*') AS n_quarantined,
       count(*) FILTER (json_text SIMILAR TO '\s*') AS n_blank,
       round(sum(transaction_value::VARCHAR::DECIMAL(30, 6)), 2)::DOUBLE AS total_value
FROM credit_feed AS feed LEFT JOIN {{credit_lines}} AS sound USING (line_id)
GROUP BY feed.file_name
