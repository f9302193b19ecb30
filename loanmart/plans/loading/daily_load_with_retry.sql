-- uses: sound_borrowers, sound_loans, sound_schedules, sound_payments
WITH borrowers AS (
    SELECT s.borrower_id AS row_key, row_no, timezone('UTC', landed_at)::DATE AS landed_on,
           landed_on AS ready_on
    FROM sound_borrowers s JOIN landed_borrowers USING (row_no)
    WHERE s.borrower_id NOT IN (SELECT borrower_id FROM borrower_table)
    QUALIFY row_number() OVER (PARTITION BY s.borrower_id ORDER BY ready_on, row_no) = 1
), loans AS (
    FROM (
        SELECT s.loan_id AS row_key, s.row_no, timezone('UTC', landed_at)::DATE AS landed_on,
               greatest(timezone('UTC', landed_at)::DATE, b.ready_on) AS ready_on
        FROM sound_loans s JOIN landed_loans USING (row_no)
        LEFT JOIN borrowers b ON b.row_key = s.borrower_id
        WHERE s.loan_id NOT IN (SELECT loan_id FROM loan_table)
          AND (s.borrower_id IS NULL OR b.row_key IS NOT NULL
               OR s.borrower_id IN (SELECT borrower_id FROM borrower_table))
    ) QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ready_on, row_no) = 1
), unstored AS (
    SELECT 'payment_schedule' AS target_table, s.schedule_id AS row_key, row_no, s.loan_id,
           timezone('UTC', landed_at)::DATE AS landed_on
    FROM sound_schedules s JOIN landed_schedules USING (row_no)
    WHERE s.schedule_id NOT IN (SELECT schedule_id FROM payment_schedule)
    UNION ALL
    SELECT 'loan_payment', payment_id, row_no, loan_id, timezone('UTC', landed_at)::DATE
    FROM sound_payments JOIN landed_payments USING (row_no)
    WHERE payment_id NOT IN (SELECT payment_id FROM loan_payment)
), children AS (
    FROM (
        SELECT target_table, u.row_key, u.row_no, u.landed_on,
               greatest(u.landed_on, l.ready_on) AS ready_on
        FROM unstored u LEFT JOIN loans l ON l.row_key = u.loan_id
        WHERE u.loan_id IS NULL OR l.row_key IS NOT NULL
           OR u.loan_id IN (SELECT loan_id FROM loan_table)
    ) QUALIFY row_number() OVER (PARTITION BY target_table, row_key ORDER BY ready_on, row_no) = 1
)
SELECT target_table, row_key, row_no, ready_on AS loaded_on,
       (ready_on - landed_on)::INT AS days_waited
FROM (FROM children
      UNION ALL SELECT 'borrower_table', * FROM borrowers
      UNION ALL SELECT 'loan_table', * FROM loans)
