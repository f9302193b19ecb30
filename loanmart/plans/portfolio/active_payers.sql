-- The exact counts that approx_active_payers estimates.
-- uses: loans_with_address
SELECT ['state_month', 'state', 'month', 'total'][grouping(state, paid_month) + 1] AS level,
       state, paid_month, count(*) AS payment_count, count(DISTINCT borrower_id) AS payers
FROM (SELECT state, borrower_id, date_trunc('month', date_paid)::DATE AS paid_month
      FROM loan_payment JOIN loans_with_address USING (loan_id)
      WHERE has_borrower AND date_paid IS NOT NULL AND amount_paid > 0)
GROUP BY CUBE (state, paid_month) HAVING count(*) > 0
