WITH offences AS (
    SELECT loan_id, 'no_borrower' AS finding
    FROM loan_table ANTI JOIN borrower_table USING (borrower_id)
    UNION ALL
    SELECT loan_id, 'no_schedule' FROM loan_table ANTI JOIN payment_schedule USING (loan_id)
    UNION ALL
    SELECT loan_id, 'term_mismatch' FROM loan_table
    WHERE date_diff('month', date_of_release, maturity_date) <> term
    UNION ALL
    SELECT loan_id, 'schedule_below_principal' FROM loan_table JOIN payment_schedule USING (loan_id)
    GROUP BY loan_id, loan_amount HAVING sum(expected_payment_amount) < loan_amount
    UNION ALL
    SELECT loan_id, 'due_after_maturity' FROM loan_table JOIN payment_schedule USING (loan_id)
    WHERE expected_payment_date > maturity_date
    UNION ALL
    SELECT loan_id, 'paid_before_release' FROM loan_table JOIN loan_payment USING (loan_id)
    WHERE date_paid < date_of_release
    UNION ALL
    SELECT loan_id, 'incomplete_schedule' FROM loan_table JOIN payment_schedule USING (loan_id)
    WHERE expected_payment_date IS NULL OR expected_payment_amount IS NULL
    UNION ALL
    SELECT loan_id, 'incomplete_payment' FROM loan_table JOIN loan_payment USING (loan_id)
    WHERE date_paid IS NULL OR amount_paid IS NULL
)
SELECT loan_id, finding, count(*) AS row_count FROM offences GROUP BY ALL
