SELECT schedule_id, s.loan_id, expected_payment_date, payment_id, date_paid, amount_paid,
       (date_paid - expected_payment_date)::INT AS days_after
FROM payment_schedule s
LEFT JOIN loan_payment p ON p.loan_id = s.loan_id AND date_paid >= expected_payment_date
QUALIFY row_number() OVER (PARTITION BY schedule_id ORDER BY date_paid, payment_id) = 1
