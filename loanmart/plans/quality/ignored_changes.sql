-- uses: sound_borrowers, sound_loans, sound_schedules, sound_payments
WITH side_by_side AS (
    SELECT 'borrower_table' AS target_table, row_no,
           unnest(['state', 'city', 'zip_code']) AS column_name, borrower_id AS row_key,
           unnest([s.state, s.city, s.zip_code]) AS stored_value,
           unnest([n.state, n.city, n.zip_code]) AS landed_value
    FROM sound_borrowers n JOIN borrower_table s USING (borrower_id)
    UNION ALL
    SELECT 'loan_table', row_no,
           unnest(['borrower_id', 'date_of_release', 'term', 'interest_rate', 'loan_amount',
                   'downpayment', 'payment_frequency', 'maturity_date']), loan_id,
           unnest([s.borrower_id, s.date_of_release::TEXT, s.term::TEXT, s.interest_rate::TEXT,
                   s.loan_amount::TEXT, s.downpayment::TEXT, s.payment_frequency,
                   s.maturity_date::TEXT]),
           unnest([n.borrower_id, n.date_of_release::TEXT, n.term::TEXT, n.interest_rate::TEXT,
                   n.loan_amount::TEXT, n.downpayment::TEXT, n.payment_frequency,
                   n.maturity_date::TEXT])
    FROM sound_loans n JOIN loan_table s USING (loan_id)
    UNION ALL
    SELECT 'payment_schedule', row_no,
           unnest(['loan_id', 'expected_payment_date', 'expected_payment_amount']), schedule_id,
           unnest([s.loan_id, s.expected_payment_date::TEXT, s.expected_payment_amount::TEXT]),
           unnest([n.loan_id, n.expected_payment_date::TEXT, n.expected_payment_amount::TEXT])
    FROM sound_schedules n JOIN payment_schedule s USING (schedule_id)
    UNION ALL
    SELECT 'loan_payment', row_no, unnest(['loan_id', 'amount_paid', 'date_paid']), payment_id,
           unnest([s.loan_id, s.amount_paid::TEXT, s.date_paid::TEXT]),
           unnest([n.loan_id, n.amount_paid::TEXT, n.date_paid::TEXT])
    FROM sound_payments n JOIN loan_payment s USING (payment_id)
)
FROM side_by_side WHERE stored_value IS DISTINCT FROM landed_value
