-- uses: loans_with_address
SELECT (row_number() OVER (ORDER BY sum(amount_paid) DESC, borrower_id))::INT AS payer_rank,
       borrower_id, state, city, sum(amount_paid)::DECIMAL(25, 4) AS paid_total,
       count(*) AS payment_count, count(DISTINCT loan_id) AS paying_loans
FROM loan_payment JOIN loans_with_address USING (loan_id)
WHERE has_borrower AND amount_paid IS NOT NULL
GROUP BY borrower_id, state, city
QUALIFY payer_rank <= 20
