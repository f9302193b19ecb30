-- uses: daily_positions
WITH ages AS (
    SELECT loan_id, date_trunc('month', date_of_release)::DATE AS release_month,
           unnest(generate_series(0, date_diff('month', date_of_release, DATE '2024-12-31')))::INT
               AS months_on_book
    FROM loan_table WHERE date_of_release BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
), flags AS (
    SELECT a.*, coalesce(days_past_due > 30, false) AS late,
           bool_or(late) OVER (PARTITION BY a.loan_id ORDER BY months_on_book) AS ever_late
    FROM ages a LEFT JOIN daily_positions p
        ON p.loan_id = a.loan_id AND p.day = last_day(release_month + to_months(months_on_book))
)
SELECT release_month, months_on_book, count(*) AS cohort_loans,
       count(*) FILTER (late) AS late_loans, count(*) FILTER (ever_late) AS ever_late_loans,
       ever_late_loans / cohort_loans AS ever_late_rate
FROM flags GROUP BY release_month, months_on_book
