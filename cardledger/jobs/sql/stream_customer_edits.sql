WITH winners AS (
    SELECT ssn, lower(column_name) AS cell, new_value, edit_id
    FROM customer_edits JOIN {{customer_edit_outcomes}} USING (edit_id)
    WHERE outcome = 'applied' AND cell <> 'ssn'
), changes AS (
    SELECT ssn, map_from_entries(list((cell, new_value))) AS cells, max(edit_id) AS last_edit_id
    FROM winners
    GROUP BY ssn
)
SELECT ssn,
       if(map_contains(cells, 'first_name'), cells['first_name'], first_name) AS first_name,
       if(map_contains(cells, 'middle_name'), cells['middle_name'], middle_name) AS middle_name,
       if(map_contains(cells, 'last_name'), cells['last_name'], last_name) AS last_name,
       if(map_contains(cells, 'credit_card_no'), cells['credit_card_no'], credit_card_no)
           AS credit_card_no,
       if(map_contains(cells, 'full_street_address'), cells['full_street_address'],
          full_street_address) AS full_street_address,
       if(map_contains(cells, 'cust_city'), cells['cust_city'], cust_city) AS cust_city,
       if(map_contains(cells, 'cust_state'), cells['cust_state'], cust_state) AS cust_state,
       if(map_contains(cells, 'cust_country'), cells['cust_country'], cust_country) AS cust_country,
       if(map_contains(cells, 'cust_zip'), cells['cust_zip'], cust_zip) AS cust_zip,
       if(map_contains(cells, 'cust_phone'), cells['cust_phone'], cust_phone) AS cust_phone,
       if(map_contains(cells, 'cust_email'), cells['cust_email'], cust_email) AS cust_email,
       if(map_contains(cells, 'last_updated'), cells['last_updated'], last_updated) AS last_updated,
       last_edit_id
FROM {{curate_customers}} LEFT JOIN changes USING (ssn)
