-- uses: instalments, counted_payments
WITH judged AS (
    SELECT date_of_release, loan_amount,
           (SELECT coalesce(sum(paid), 0) FROM counted_payments p
            WHERE p.loan_id = f.loan_id AND day <= first_due + 30)::DECIMAL(25, 4)
           < (SELECT sum(due) FROM instalments i
              WHERE i.loan_id = f.loan_id AND day = first_due)::DECIMAL(25, 4) AS failed,
           EXISTS (FROM counted_payments p
                   WHERE p.loan_id = f.loan_id AND paid > 0 AND day <= DATE '2024-12-31') AS paying
    FROM (SELECT loan_id, min(day) AS first_due FROM instalments GROUP BY loan_id) f
    JOIN loan_table USING (loan_id)
    WHERE date_of_release IS NOT NULL AND first_due + 30 <= DATE '2024-12-31'
)
SELECT date_trunc('month', date_of_release)::DATE AS release_month, count(*) AS loan_count,
       count(*) FILTER (failed) AS failed_loans,
       count(*) FILTER (failed AND NOT paying) AS never_paid_loans,
       coalesce(sum(loan_amount) FILTER (failed), 0)::DECIMAL(35, 2) AS failed_principal,
       failed_loans / loan_count AS failure_rate
FROM judged GROUP BY release_month
