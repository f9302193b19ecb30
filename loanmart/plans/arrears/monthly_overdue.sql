-- uses: daily_positions
WITH months AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) m (month)
), behind AS (
    SELECT loan_id, day, amount_at_risk FROM daily_positions
    WHERE amount_at_risk > 0 AND day = last_day(day)
)
SELECT month_end, count(b.loan_id) AS overdue_loans,
       coalesce(sum(b.amount_at_risk), 0)::DECIMAL(25, 4) AS overdue_amount,
       count(b.loan_id) - count(earlier.loan_id) AS newly_overdue
FROM months
LEFT JOIN behind b ON b.day = month_end
LEFT JOIN behind earlier
    ON earlier.loan_id = b.loan_id AND earlier.day = last_day(month_end - INTERVAL 1 MONTH)
GROUP BY month_end
