-- uses: report_day_positions
WITH coming AS (
    SELECT loan_id, day, due, greatest(paid_to_date - due_to_date, 0) AS credit,
           (due_so_far - due - due_to_date)::DECIMAL(25, 4) AS coming_before,
           least(due, greatest(credit - coming_before, 0)) AS prepaid
    FROM instalments JOIN report_day_positions USING (loan_id) WHERE day > DATE '2024-12-31'
)
SELECT date_trunc('month', day)::DATE AS due_month, sum(due)::DECIMAL(25, 4) AS scheduled_amount,
       sum(prepaid)::DECIMAL(25, 4) AS prepaid_amount,
       sum(due - prepaid)::DECIMAL(25, 4) AS expected_amount,
       count(DISTINCT loan_id) FILTER (prepaid < due) AS open_loans
FROM coming GROUP BY ALL
