-- The rows of loans that were paid in full and have had no activity since 2022.
WITH children AS (
    SELECT 'payment_schedule' AS source_table, schedule_id AS row_key, loan_id,
           expected_payment_amount AS amount, expected_payment_date AS day
    FROM payment_schedule
    UNION ALL
    SELECT 'loan_payment', payment_id, loan_id, amount_paid, date_paid FROM loan_payment
), closed AS (
    SELECT loan_id, max(day) AS last_activity
    FROM children JOIN loan_table USING (loan_id)
    GROUP BY loan_id
    HAVING count(day) = count(*) AND count(amount) = count(*) AND max(day) < DATE '2023-01-01'
       AND sum(amount) FILTER (source_table = 'loan_payment')
           >= sum(amount) FILTER (source_table = 'payment_schedule' AND amount > 0)
)
SELECT source_table, row_key, loan_id, amount::DECIMAL(27, 4) AS amount, last_activity
FROM (FROM children
      UNION ALL SELECT 'loan_table', loan_id, loan_id, loan_amount, NULL FROM loan_table)
JOIN closed USING (loan_id)
