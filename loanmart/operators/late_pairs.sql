-- Each schedule row of a stored loan with each later payment of that loan.
SELECT loan_id, expected_payment_amount, (date_paid - expected_payment_date)::INT AS par_days
FROM loan_table JOIN payment_schedule USING (loan_id) JOIN loan_payment USING (loan_id)
WHERE date_paid > expected_payment_date
