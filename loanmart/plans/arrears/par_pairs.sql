SELECT loan_id, loan_amount, schedule_id, expected_payment_date, expected_payment_amount,
       payment_id, date_paid, amount_paid, (date_paid - expected_payment_date)::INT AS par_days
FROM loan_table JOIN payment_schedule USING (loan_id) LEFT JOIN loan_payment USING (loan_id)
WHERE date_paid > expected_payment_date OR date_paid IS NULL
