SELECT credit_card_no,
       bill_month,
       count(*) FILTER (is_late) AS n_late,
       coalesce(round(sum(amount) FILTER (NOT is_late), 2), 0)::DOUBLE AS closed_total,
       coalesce(round(sum(amount) FILTER (is_late), 2), 0)::DOUBLE AS late_total,
       coalesce(round(sum(amount), 2), 0)::DOUBLE AS restated_total
FROM (SELECT *, received_at >= bill_month + INTERVAL 1 MONTH AS is_late FROM {{billable}})
GROUP BY credit_card_no, bill_month
HAVING n_late > 0
