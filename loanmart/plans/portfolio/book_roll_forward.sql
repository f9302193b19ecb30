-- The open balance from month end to month end, through lending, repayments and write-offs.
-- uses: instalments, counted_payments
WITH months AS (
    SELECT last_day(DATE '2020-12-01' + to_months(n::INT)) AS month_end FROM range(49) t(n)
), sums AS (
    SELECT loan_id, month_end, last_day(date_of_release) = month_end AS is_new,
           coalesce((SELECT sum(due) FROM instalments i WHERE i.loan_id = l.loan_id), 0)
               ::DECIMAL(25, 4) AS start,
           (SELECT sum(paid) FROM counted_payments p
            WHERE p.loan_id = l.loan_id AND day <= month_end) AS paid,
           EXISTS (FROM loan_actions a WHERE a.loan_id = l.loan_id AND action_type = 'write_off'
                                         AND action_date <= month_end) AS is_off
    FROM loan_table l JOIN months ON date_of_release <= month_end
), balances AS (
    SELECT *, greatest(start - coalesce(paid, 0), 0) AS balance FROM sums
), moves AS (
    SELECT *, coalesce(lag(balance) OVER life, start) - balance AS fall,
           coalesce(lag(is_off) OVER life, false) AS had_left
    FROM balances
    WINDOW life AS (PARTITION BY loan_id ORDER BY month_end)
), lines AS (
    SELECT month_end,
           coalesce(sum(start) FILTER (is_new), 0) AS added,
           coalesce(sum(fall) FILTER (NOT had_left), 0) AS repaid,
           coalesce(sum(balance) FILTER (is_off AND NOT had_left), 0) AS written_off,
           coalesce(sum(balance) FILTER (NOT is_off), 0) AS closing,
           coalesce(sum(fall) FILTER (had_left), 0) AS recovered
    FROM months LEFT JOIN moves USING (month_end)
    GROUP BY month_end
)
SELECT month_end, lag(closing) OVER (ORDER BY month_end) AS opening, * EXCLUDE (month_end)
FROM lines
QUALIFY opening IS NOT NULL
