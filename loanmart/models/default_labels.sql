-- The loans released in 2023, and whether each was over 90 days past due a year later.
-- uses: instalments, counted_payments
WITH horizons AS (
    SELECT loan_id, date_of_release + 365 AS horizon,
           (SELECT coalesce(sum(paid), 0) FROM counted_payments p
            WHERE p.loan_id = l.loan_id AND day <= date_of_release + 365) AS paid
    FROM loan_table l WHERE year(date_of_release) = 2023
)
SELECT loan_id, coalesce(horizon - min(day) FILTER (due_so_far > paid) > 90, false)::INT AS label
FROM horizons JOIN instalments USING (loan_id)
GROUP BY loan_id, horizon
