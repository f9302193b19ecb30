-- uses: daily_positions
WITH months AS (
    SELECT loan_id, last_day(day) AS day, sum(due) AS due, sum(paid) AS paid
    FROM ledger_entries GROUP BY ALL
)
SELECT loan_id, day AS month_end, coalesce(due, 0)::DECIMAL(25, 4) AS due_in_month,
       coalesce(paid, 0)::DECIMAL(25, 4) AS paid_in_month, amount_at_risk, balance, days_past_due
FROM daily_positions LEFT JOIN months USING (loan_id, day)
WHERE day = last_day(day) AND day >= DATE '2021-01-31' AND due_to_date > 0
  AND (balance > 0 OR scheduled::DECIMAL(25, 4) > paid_to_date - paid_in_month)
