-- The size, paid share and lateness of each borrower who has had an instalment due.
-- uses: report_day_positions
SELECT borrower_id, ln(sum(due_to_date)) AS log_due,
       greatest(least(sum(paid_to_date)::DOUBLE / sum(due_to_date), 2), 0) AS paid_ratio,
       ln(1 + max(days_past_due)) AS log_days
FROM report_day_positions JOIN loan_table USING (loan_id)
WHERE borrower_id IS NOT NULL
GROUP BY borrower_id
HAVING sum(due_to_date) > 0
