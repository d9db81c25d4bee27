SELECT credit_card_no, count(*) AS n_transactions
FROM card_transactions
WHERE credit_card_no IS NOT NULL
GROUP BY credit_card_no
HAVING 1000 * count(*) > (SELECT count(credit_card_no) FROM card_transactions)
