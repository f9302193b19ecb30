-- The schedule rows that are owed, each with its loan's running total.
SELECT schedule_id, loan_id, expected_payment_date AS day, expected_payment_amount AS due,
       sum(expected_payment_amount) OVER (
           PARTITION BY loan_id ORDER BY expected_payment_date, schedule_id) AS due_so_far
FROM payment_schedule
WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
