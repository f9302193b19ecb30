-- uses: daily_positions
WITH stages AS (
    SELECT loan_id, day AS month_end, due_to_date,
           CASE WHEN paid_to_date >= scheduled THEN 'paid' WHEN days_past_due = 0 THEN 'current'
                WHEN days_past_due <= 30 THEN '1_30' WHEN days_past_due <= 60 THEN '31_60'
                WHEN days_past_due <= 90 THEN '61_90' ELSE 'over_90' END AS stage
    FROM daily_positions WHERE day = last_day(day)
), moves AS (
    SELECT a.month_end, a.stage AS from_stage, b.stage AS to_stage, count(*) AS loan_count
    FROM stages a JOIN stages b ON b.loan_id = a.loan_id AND b.month_end = last_day(a.month_end + 1)
    WHERE a.due_to_date > 0 AND a.month_end >= DATE '2021-01-31' GROUP BY ALL
)
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY month_end, from_stage) AS roll_rate
FROM moves
