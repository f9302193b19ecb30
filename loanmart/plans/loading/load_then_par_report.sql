-- uses: load_statuses, sound_schedules, sound_payments
WITH taken AS (
    SELECT source_table, row_no FROM load_statuses WHERE status = 'insert'
), loans AS (
    SELECT parent_id AS loan_id FROM known_parents WHERE source_table = 'landed_payments'
), schedules AS (
    SELECT loan_id, expected_payment_date, expected_payment_amount FROM payment_schedule
    UNION ALL
    SELECT loan_id, expected_payment_date, expected_payment_amount
    FROM sound_schedules JOIN taken USING (row_no) WHERE source_table = 'landed_schedules'
), payments AS (
    SELECT loan_id, date_paid FROM loan_payment
    UNION ALL
    SELECT loan_id, date_paid
    FROM sound_payments JOIN taken USING (row_no) WHERE source_table = 'landed_payments'
)
SELECT loan_id, (date_paid - expected_payment_date)::INT AS par_days,
       (sum(expected_payment_amount) FILTER (date_paid IS NOT NULL) OVER loan)::DECIMAL(25, 2)
           AS total_amount_at_risk
FROM loans JOIN schedules USING (loan_id) JOIN payments USING (loan_id)
WHERE date_paid > expected_payment_date OR date_paid IS NULL
WINDOW loan AS (PARTITION BY loan_id)
QUALIFY count(date_paid) OVER loan > 0
