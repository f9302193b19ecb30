-- uses: report_day_positions
SELECT borrower_id, state, count(loan_id) AS loan_count,
       min(date_of_release) AS first_release, max(date_of_release) AS last_release,
       coalesce(sum(loan_amount), 0)::DECIMAL(35, 2) AS borrowed,
       coalesce(sum(paid_to_date), 0)::DECIMAL(25, 4) AS paid,
       coalesce(sum(amount_at_risk), 0)::DECIMAL(25, 4) AS overdue,
       coalesce(sum(balance), 0)::DECIMAL(25, 4) AS balance
FROM borrower_table
LEFT JOIN loan_table USING (borrower_id) LEFT JOIN report_day_positions USING (loan_id)
GROUP BY borrower_id, state
