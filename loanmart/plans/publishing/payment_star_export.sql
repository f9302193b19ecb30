-- uses: loans_with_address
SELECT payment_id, loan_id, amount_paid, date_paid,
       coalesce(left(date_paid::TEXT, 7), 'unknown') AS paid_month,
       borrower_id, date_of_release, loan_amount, payment_frequency, state, city, zip_code
FROM loan_payment LEFT JOIN loans_with_address USING (loan_id)
