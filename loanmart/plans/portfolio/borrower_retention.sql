-- Per month, the loans paid off and those followed by another loan within 180 days.
-- uses: instalments, counted_payments
WITH progress AS (
    SELECT loan_id, day, sum(paid) OVER (PARTITION BY loan_id ORDER BY day) AS paid_so_far
    FROM counted_payments
), payoffs AS (
    SELECT loan_id, borrower_id, min(day) AS paid_off_on
    FROM progress p JOIN loan_table USING (loan_id)
    WHERE borrower_id IS NOT NULL
      AND paid_so_far >= (SELECT sum(due) FROM instalments i WHERE i.loan_id = p.loan_id)
    GROUP BY ALL
), waits AS (
    SELECT *, (SELECT min(date_of_release) FROM loan_table l
               WHERE l.borrower_id = p.borrower_id AND l.loan_id <> p.loan_id
                 AND date_of_release - paid_off_on BETWEEN 0 AND 180) - paid_off_on AS wait
    FROM payoffs p
    WHERE paid_off_on < DATE '2024-07-01'
)
SELECT date_trunc('month', paid_off_on)::DATE AS payoff_month, count(*) AS paid_off_loans,
       count(DISTINCT borrower_id) AS borrower_count, count(wait) AS renewed_loans,
       count(DISTINCT borrower_id) FILTER (wait IS NOT NULL) AS returning_borrowers,
       returning_borrowers / borrower_count AS retention_rate, median(wait)::DOUBLE AS median_wait
FROM waits
GROUP BY payoff_month
