SELECT ssn,
       count(cust_ssn) AS n_transactions,
       count(DISTINCT branch_code) AS n_branches,
       min(timeid) AS first_date,
       max(timeid) AS last_date,
       round(sum(if(kind = 'Education', spent, 0)), 2)::DOUBLE AS education_value,
       round(sum(if(kind = 'Entertainment', spent, 0)), 2)::DOUBLE AS entertainment_value,
       round(sum(if(kind = 'Healthcare', spent, 0)), 2)::DOUBLE AS healthcare_value,
       round(sum(if(kind = 'Grocery', spent, 0)), 2)::DOUBLE AS grocery_value,
       round(sum(if(kind = 'Test', spent, 0)), 2)::DOUBLE AS test_value,
       round(sum(if(kind = 'Gas', spent, 0)), 2)::DOUBLE AS gas_value,
       round(sum(if(kind = 'Bills', spent, 0)), 2)::DOUBLE AS bills_value,
       round(sum(if(
           kind IN ('Education', 'Entertainment', 'Healthcare', 'Grocery', 'Test', 'Gas', 'Bills'),
           0, spent
       )), 2)::DOUBLE AS other_value
FROM (
    SELECT *, transaction_type AS kind, coalesce(amount, 0) AS spent
    FROM (SELECT DISTINCT ssn FROM card_customers) LEFT JOIN {{transactions}} ON ssn = cust_ssn
)
GROUP BY ssn
