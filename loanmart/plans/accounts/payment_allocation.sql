-- uses: instalments, counted_payments
WITH receipts AS (
    SELECT *, sum(paid) OVER (PARTITION BY loan_id ORDER BY day, payment_id) AS paid_so_far
    FROM counted_payments WHERE paid > 0
), dues AS (
    SELECT * REPLACE (due_so_far::DECIMAL(25, 4) AS due_so_far) FROM instalments
), parts AS (
    SELECT payment_id, schedule_id, loan_id, (p.day - i.day)::INT AS days_late,
           least(paid_so_far, due_so_far) - greatest(paid_so_far - paid, due_so_far - due) AS part
    FROM receipts p JOIN dues i USING (loan_id)
    UNION ALL
    SELECT payment_id, NULL, loan_id, NULL,
           least(paid, paid_so_far - (SELECT coalesce(max(due_so_far), 0) FROM dues i
                                      WHERE i.loan_id = p.loan_id))
    FROM receipts p
)
SELECT payment_id, schedule_id, loan_id, part::DECIMAL(25, 4) AS allocated, days_late
FROM parts WHERE part > 0
