SELECT transaction_id, timeid, year(timeid)::INT AS year_no, month(timeid)::INT AS month_no
FROM {{transactions}}
