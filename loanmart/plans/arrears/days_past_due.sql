-- uses: settled_instalments
SELECT schedule_id, loan_id, day AS expected_payment_date, settled_on, delay AS days_past_due
FROM settled_instalments
