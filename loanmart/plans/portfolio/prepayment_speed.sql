-- Per month, how much of what was due over 30 days after its end was paid in it.
-- uses: instalments, counted_payments
WITH months AS (
    SELECT (DATE '2021-01-01' + to_months(n::INT))::DATE AS month_start FROM range(48) t(n)
), paid AS (
    SELECT l.loan_id, month_start,
           coalesce(sum(paid) FILTER (day < month_start), 0) AS paid_before,
           coalesce(sum(paid) FILTER (day <= last_day(month_start)), 0) AS paid_after
    FROM loan_table l JOIN months ON date_of_release < month_start
    LEFT JOIN counted_payments p ON p.loan_id = l.loan_id
    GROUP BY ALL
), distant AS (
    SELECT loan_id, month_start,
           sum(least(due, greatest(due_so_far - paid_before, 0))) AS at_start,
           sum(least(due, greatest(due_so_far - paid_after, 0))) AS at_end
    FROM paid JOIN instalments USING (loan_id)
    WHERE day > last_day(month_start) + 30
    GROUP BY ALL
)
SELECT month_start, count(*) AS pool_loans, sum(at_start) AS open_balance,
       sum(greatest(at_start - at_end, 0)) AS prepaid_amount,
       count(*) FILTER (at_end = 0) AS closed_early,
       prepaid_amount::DOUBLE / open_balance::DOUBLE AS monthly_rate,
       1 - (1 - monthly_rate) ** 12 AS annual_rate
FROM distant
WHERE at_start > 0
GROUP BY month_start
