-- uses: daily_positions
WITH observed AS (
    SELECT (row_number() OVER w - 1)::INT AS month_no, days_past_due > 90 AS defaulted
    FROM daily_positions WHERE day = last_day(day) AND due_to_date > 0
    WINDOW w AS (PARTITION BY loan_id ORDER BY day)
    QUALIFY count(*) FILTER (defaulted OR paid_to_date >= scheduled)
        OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT *, product(1 - defaults / observed_loans) OVER (ORDER BY month_no) AS survival
FROM (SELECT month_no, count(*) AS observed_loans, count(*) FILTER (defaulted) AS defaults
      FROM observed GROUP BY month_no)
