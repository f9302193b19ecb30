-- uses: report_day_positions, loans_with_address
SELECT loan_id, borrower_id, state, city, amount_at_risk AS overdue_amount, oldest_due_date,
       days_past_due,
       (SELECT max(day) FROM counted_payments p
        WHERE p.loan_id = l.loan_id AND paid > 0 AND day <= DATE '2024-12-31') AS last_paid_on
FROM loans_with_address l JOIN report_day_positions USING (loan_id)
WHERE amount_at_risk > 0
