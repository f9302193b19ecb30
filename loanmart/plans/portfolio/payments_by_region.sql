-- uses: loans_with_address
SELECT state, city, count(*) AS payment_count, count(DISTINCT loan_id) AS paying_loans,
       count(DISTINCT borrower_id) AS paying_borrowers,
       coalesce(sum(amount_paid), 0)::DECIMAL(25, 4) AS paid_total, max(date_paid) AS last_paid_on
FROM loan_payment LEFT JOIN loans_with_address USING (loan_id) GROUP BY state, city
