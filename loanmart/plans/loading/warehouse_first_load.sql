-- uses: sound_borrowers, sound_loans, sound_schedules, sound_payments
WITH borrowers AS (
    FROM sound_borrowers QUALIFY row_no = min(row_no) OVER (PARTITION BY borrower_id)
), loans AS (
    FROM sound_loans WHERE borrower_id IS NULL OR borrower_id IN (SELECT borrower_id FROM borrowers)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY loan_id)
), schedules AS (
    FROM sound_schedules WHERE loan_id IS NULL OR loan_id IN (SELECT loan_id FROM loans)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY schedule_id)
), payments AS (
    FROM sound_payments WHERE loan_id IN (SELECT loan_id FROM loans)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY payment_id)
)
SELECT loan_id, borrower_id, state, loan_amount,
       (SELECT count(*) FROM schedules WHERE loan_id = l.loan_id) AS schedule_rows,
       (SELECT count(*) FROM payments WHERE loan_id = l.loan_id) AS payment_rows,
       coalesce((SELECT sum(expected_payment_amount) FROM schedules WHERE loan_id = l.loan_id),
                0)::DECIMAL(25, 2) AS expected_total,
       coalesce((SELECT sum(amount_paid) FROM payments WHERE loan_id = l.loan_id),
                0)::DECIMAL(25, 4) AS paid_total
FROM loans l LEFT JOIN borrowers USING (borrower_id)
