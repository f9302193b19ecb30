-- What the loans released by September 2024 paid in each of the next three months, per state.
-- uses: loans_with_address, counted_payments
WITH loan_months AS (
    SELECT loan_id, state,
           unnest([DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01']) AS month_start
    FROM loans_with_address WHERE date_of_release <= DATE '2024-09-30'
)
SELECT state, month_start, coalesce(sum(paid), 0)::DECIMAL(25, 4) AS actual_amount
FROM loan_months m
LEFT JOIN counted_payments p ON p.loan_id = m.loan_id AND date_trunc('month', day) = month_start
GROUP BY state, month_start
