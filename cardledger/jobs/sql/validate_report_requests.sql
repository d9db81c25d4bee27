WITH fields AS (
    SELECT request_id,
           report,
           if(zip_text SIMILAR TO '[0-9]{5}', NULL, 'zip') AS bad_zip,
           if(year_text SIMILAR TO '[0-9]{4}', NULL, 'year') AS bad_year,
           if(month_text SIMILAR TO '0[1-9]|1[0-2]', NULL, 'month') AS bad_month,
           if(ssn_text SIMILAR TO '[0-9]{9}', NULL, 'ssn') AS bad_ssn,
           if(card_text SIMILAR TO '[0-9]{16}', NULL, 'card') AS bad_card,
           if(state_text SIMILAR TO '[A-Za-z]{2}', NULL, 'state') AS bad_state,
           if(type_text SIMILAR TO '[A-Za-z]+'
              AND lower(type_text)
                  SIMILAR TO 'education|entertainment|healthcare|grocery|test|gas|bills',
              NULL, 'type') AS bad_type,
           if(start_text SIMILAR TO '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}'
              AND try_cast(start_text AS DATE) IS NOT NULL, NULL, 'start') AS bad_start,
           if(end_text SIMILAR TO '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}'
              AND try_cast(end_text AS DATE) IS NOT NULL, NULL, 'end') AS bad_end
    FROM report_requests
), checked AS (
    SELECT request_id,
           CASE report WHEN 'zip_month' THEN concat_ws(',', bad_zip, bad_year, bad_month)
                       WHEN 'type_total' THEN concat_ws(',', bad_type)
                       WHEN 'state_total' THEN concat_ws(',', bad_state)
                       WHEN 'customer' THEN concat_ws(',', bad_ssn)
                       WHEN 'bill' THEN concat_ws(',', bad_card, bad_year, bad_month)
                       WHEN 'date_range' THEN concat_ws(',', bad_ssn, bad_start, bad_end)
                       ELSE 'report'
           END AS failed_fields
    FROM fields
)
SELECT request_id, failed_fields = '' AS is_valid, failed_fields
FROM checked
