-- Every loan with an entry, on the report date.
-- uses: ledger_entries
WITH sums AS (
    SELECT loan_id, sum(due) AS scheduled,
           coalesce(sum(due) FILTER (day <= DATE '2024-12-31'), 0)::DECIMAL(25, 4) AS due_to_date,
           coalesce(sum(paid) FILTER (day <= DATE '2024-12-31'), 0)::DECIMAL(25, 4) AS paid_to_date
    FROM ledger_entries GROUP BY loan_id
)
SELECT *, greatest(due_to_date - paid_to_date, 0)::DECIMAL(25, 4) AS amount_at_risk,
       greatest(scheduled - paid_to_date, 0)::DECIMAL(25, 4) AS balance,
       coalesce(DATE '2024-12-31' - oldest_due_date, 0)::INT AS days_past_due
FROM (
    SELECT *, (SELECT min(day) FROM instalments i
               WHERE i.loan_id = s.loan_id AND day <= DATE '2024-12-31'
                 AND due_so_far > s.paid_to_date) AS oldest_due_date
    FROM sums s
)
